"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. A golden-ratio sequence, mapped through the cumulative targets, assigns a source to each
slot of the mix, and a source's n-th slot holds its n-th block. This keeps every contiguous range of
the mix close to the target proportions, as well as the mix as a whole.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.frames import (
    document_key,
    checkpoint_table,
    add_exclusive_prefix_sum,
    text_or_empty,
)
from matinee.runtime.scaling import skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = (sqrt(5) - 1) / 2

# Targets are computed in a single task, with one row per source.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix.

    * ``documents``: ``row_no, key, doc_id, source, size``, one row per input row.
    * ``sources``: ``source, source_size, target`` and other columns, with sizes in words.
    * ``schedule``: ``slot, place, row_no, doc_id, source, epoch, first_word, n_words``. Lists the word spans
      to read from each document, in ``slot, place`` order. Slot numbers increase but may have gaps.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, first_slot`` per input row. ``taken`` includes repeats."""
        usage_stats = self.schedule.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_usage = _join_on_source(self.documents, self.sources).join(
            usage_stats, "row_no", "left"
        )
        sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
        return doc_usage.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "first_slot",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents in full, with all columns, once per epoch in which they are sampled.

        The document that crosses a source's target is included if at least half of it is sampled.
        """
        sampled_words = self.schedule.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        grouped = self.documents.join(sampled_words, "row_no").groupBy(
            _row_identity(F.col("key"))
        )
        copy_counts = grouped.agg(
            F.sum(F.round(F.col("taken") / F.col("size")).cast("bigint")).alias(
                "n_copies"
            )
        )
        unique_docs = docs.select(
            _row_identity(document_key()), F.struct("*").alias("row")
        ).dropDuplicates(["identity"])
        sampled_docs = unique_docs.join(copy_counts.filter("n_copies > 0"), "identity")
        return sampled_docs.select(
            "row", F.explode(F.sequence(F.lit(1), "n_copies"))
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated according to the ``source, weight`` table.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight. Every
    source meets its target to the nearest word. The plan is deterministic given the rows and the seed.

    Texts of any length are split on ASCII whitespace. Null or blank texts have size 0 and are never
    sampled. Null is a valid source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Ids may be null or duplicated, and duplicate rows count separately.
    Other columns are ignored, and empty input produces an empty mix.
    """
    documents = checkpoint_table(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            document_key().alias("key"),
            "doc_id",
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = checkpoint_table(
        _compute_source_targets(documents, weights, share, max_epochs, block_words)
    )
    spans = _split_into_blocks(documents, sources, block_words, seed).join(
        _assign_slots(sources), ["source_no", "block"], "left"
    )
    # The sequence's discrepancy leaves a few blocks without a slot; append them to the end of the mix.
    slot = F.coalesce(
        "slot", F.col("n_slots") + F.col("first_point") + F.col("block")
    ).alias("slot")
    schedule = spans.select(
        slot, "place", "row_no", "doc_id", "source", "epoch", "first_word", "n_words"
    )
    return MixPlan(documents, sources, schedule)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to the sorted sources, nulls last."""
    sources = _check_source_limit(docs.select("source").distinct())
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight",
        F.get(
            F.lit([float(weight) for weight in weights]), source_index % len(weights)
        ),
    )


def _row_identity(key: Column) -> Column:
    return F.concat_ws(" ", key, "source").alias("identity")


def _check_source_limit(sources: DataFrame) -> DataFrame:
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    return sources


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    keyed_sources = sources.withColumn("source_key", F.struct("source")).drop("source")
    return skew_join(
        df.withColumn("source_key", F.struct("source")),
        keyed_sources,
        "source_key",
        how,
    ).drop("source_key")


def _compute_source_targets(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, its ``quota`` in whole words, and its point range (one point per block)."""
    source_sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = _join_on_source(_check_source_limit(source_sizes), source_weights, "left")

    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are saturated,
    # each source gives a candidate level in words per unit of weight. The true level is the maximum.
    cap = F.when(
        F.col("weight").isNotNull(), max_epochs * F.col("source_size")
    ).otherwise(0)
    saturation_window = Window.orderBy(cap / F.col("weight"), "source")
    prefix_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = Window.orderBy(F.desc("source_no"))
    global_window = Window.partitionBy()
    remaining_words = share * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(prefix_window) - cap
    )
    return (
        sources.withColumn("source_no", F.row_number().over(saturation_window))
        .withColumn("level", remaining_words / F.sum("weight").over(suffix_window))
        .withColumn(
            "target",
            F.least(
                cap.cast("double"), F.max("level").over(global_window) * F.col("weight")
            ),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
        .withColumn(
            "first_point", F.sum("n_blocks").over(suffix_window) - F.col("n_blocks")
        )
        .withColumn("n_slots", F.sum("n_blocks").over(global_window))
        .drop("level")
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return ``source_no, block, slot``, where ``block`` is the slot's rank among the slots of its source."""
    n_slots, n_sources = sources.agg(
        F.coalesce(F.max("n_slots"), F.lit(0)), F.count("*")
    ).first()
    point = F.floor((F.col("id") * GOLDEN_RATIO + 0.5) % 1 * n_slots)
    slots = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    # Binning, with about one bin per source, turns the range join on cumulative targets into an equi-join.
    bin_width = max(1, ceil(n_slots / max(1, n_sources)))
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("n_blocks") - 1
    bin_id = F.explode(
        F.sequence(F.floor(first_point / bin_width), F.floor(last_point / bin_width))
    ).alias("cell")
    source_bins = sources.filter("n_blocks > 0").select(
        "source_no", "first_point", "n_blocks", bin_id
    )
    assigned_slots = (
        slots.withColumn("cell", F.floor(F.col("point") / bin_width))
        .join(F.broadcast(source_bins), "cell")
        .filter(F.col("point").between(first_point, last_point))
        .select(
            "source_no",
            "slot",
            F.floor(F.col("slot") / (isqrt(n_slots * n_sources) + 1)).alias("stripe"),
        )
    )
    return add_exclusive_prefix_sum(
        assigned_slots, "source_no", ["slot"], F.lit(1), "block"
    ).drop("stripe")


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries and return one row per span, up to each source's quota."""
    n_stripes = F.ceil(F.sqrt("n_documents"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "key"), 12) / 2**52
    epoch_docs = (
        _join_on_source(documents.filter("size > 0"), sources.filter("quota > 0"))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) DIV source_size"))),
        )
        .withColumn("draw", uniform)
        .withColumn(
            "stripe", F.col("epoch") * n_stripes + F.floor(F.col("draw") * n_stripes)
        )
    )
    docs_with_offsets = add_exclusive_prefix_sum(
        epoch_docs, "source_no", ["draw", "key", "row_no"], F.col("size"), "start"
    ).filter("start < quota")
    doc_end = F.least(F.col("start") + F.col("size"), "quota")
    blocks = F.sequence(
        F.floor(F.col("start") / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    return docs_with_offsets.withColumn("block", F.explode(blocks)).withColumns(
        {
            "place": span_start - block_start,
            "first_word": span_start - F.col("start"),
            "n_words": F.least(doc_end, block_start + block_words) - span_start,
        }
    )
