"""Jobs that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.once import evaluate_once
from matinee.llm import (
    bpe,
    chat,
    exact_dedup,
    jaccard_join,
    mixing,
    suffix_dedup,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from matinee.llm.frames import text_or_empty
from matinee.llm.shingles import SimilaritySettings
from matinee.runtime.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep among each document's exact duplicates, along with the SHA-256 of its text."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, carry={"text_sha256": F.sha2(text_or_empty(), 256)}
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    likeness: SimilaritySettings = SimilaritySettings(4, 0.85),
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return jaccard_join.find_near_duplicates(
        read_table(spark, data_dir, "documents"), likeness
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights of 1, 2 and 3, and report the number of words sampled per document."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).usage()


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    token_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = token_dir or f"{create_scratch_folder(spark)}/tokens"
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id=end_id
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, length: int = 200
) -> DataFrame:
    """Remove duplicate substrings, and return removal counts and a digest of the remaining text per document."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is divisible by ``query_step``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_step == 0)
    return vector_search.nearest_neighbors(queries, embeddings, k).neighbors


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out third of the labels."""
    score = train_toxicity(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, using the assistant message spans as the loss mask."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def unblocked_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``captures`` that were not blocked by ``url_list`` as of their fetch time."""
    return url_filter.drop_blocked(
        read_table(spark, data_dir, "captures"), read_table(spark, data_dir, "url_list")
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and return the sizes and digests of the parsed content.

    Each conversation's segments are reassembled because a digest needs its entire input at once.
    """
    parts = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("segment"), "segment", "part", "formatted", "loss_spans")
        )
    )
    conversations = (
        chat.format_chats(turns).groupBy("conv_id").agg(parts.alias("parts"))
    )
    parsed_turns = F.flatten(F.transform("parts.formatted", chat.read_turns))
    loss_texts = F.flatten(
        F.zip_with("parts.formatted", "parts.loss_spans", chat.read_trained_texts)
    )
    texts = F.struct(
        parsed_turns.alias("turns"), F.array_join(loss_texts, "").alias("trained")
    )
    lines = F.transform(
        "texts.turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.select(
        "conv_id", "parts", evaluate_once(texts).alias("texts")
    ).select(
        "conv_id",
        F.size("texts.turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("texts.trained").cast("bigint").alias("loss_chars"),
        F.sha2("texts.trained", 256).alias("loss_sha256"),
        F.length(F.array_join("parts.formatted", ""))
        .cast("bigint")
        .alias("formatted_chars"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
