"""Exact deduplication by progressive filtering: match on length, then prefix hash, then SHA-256."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.frames import (
    add_bloom_filter_flag,
    document_key,
    checkpoint_table,
    text_or_empty,
    exclude_documents,
)
from matinee.runtime.scaling import skew_join

PREFIX_BYTES = 256


def find_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_bytes: int = PREFIX_BYTES,
    carry: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per row, marking the largest ``doc_id`` of each text as kept.

    Only candidates that match another text on length and prefix are hashed in full, and text is never
    shuffled. ``carry`` maps extra output column names to expressions over the input.

    Null text is treated as empty, and long texts are not truncated. Non-null ids take precedence over
    null ids. Duplicate rows each count toward ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    carry = carry or {}
    keyed_docs = docs.select(
        "doc_id",
        F.struct(*[value.alias(name) for name, value in carry.items()], "doc_id").alias(
            "carried"
        ),
        text_or_empty().alias("text"),
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(F.substring(text_or_empty().cast("binary"), 1, prefix_bytes)).alias(
            "prefix_hash"
        ),
    )
    prefix_keys = checkpoint_table(keyed_docs.select("length", "prefix_hash"))
    same_length = add_bloom_filter_flag(
        prefix_keys, _find_duplicate_keys(prefix_keys, "length"), ["length"], "survives"
    ).filter("survives")
    same_prefix = checkpoint_table(
        _find_duplicate_keys(same_length, "length", "prefix_hash")
    )

    digest = F.when(F.col("survives"), F.unhex(F.sha2("text", 256))).alias("digest")
    flagged = add_bloom_filter_flag(
        keyed_docs, same_prefix, ["length", "prefix_hash"], "survives"
    )
    digests = checkpoint_table(flagged.select("doc_id", "carried", digest))
    candidates = digests.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = digests.filter("digest IS NULL").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    return (
        skew_join(candidates, groups, "digest")
        .unionByName(singletons)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            *[F.col("carried")[name].alias(name) for name in carry],
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns. Identical rows are also deduplicated."""
    return exclude_documents(
        docs,
        find_exact_duplicates(docs, carry={"key": document_key()}).filter("NOT kept"),
    )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
