"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.runtime.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Maximum size of a broadcast Bloom filter, in 64-bit words (one per row).
BLOOM_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a key of id and text hash that distinguishes documents with null or duplicate ids. Duplicate rows share it."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(text_or_empty())))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Batches are stored outside the executor heap, with one copy in the JVM and one in the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate on ``document_key`` and drop documents listed in ``excluded.key``, preserving all columns."""
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    # Spark would push an anti-join below the deduplication and shuffle the rows once for each operation.
    excluded_keys = excluded.select("key").distinct().withColumn("goes", F.lit(True))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(excluded_keys, "key", "left")
        .filter("goes IS NULL")
        .select("row.*")
    )


def add_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag every row whose key is in ``lookup``, without shuffling ``rows``. False positives are possible.

    The broadcast filter is capped at ``BLOOM_WORDS``; more lookup keys only raise the false positive rate.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 12), {BLOOM_WORDS})")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63))"
    )
    bloom = lookup.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(bitmask).alias("bloom_bits")
    )
    probed = rows.join(F.broadcast(bloom), word_index == F.col("bloom_word"), "left")
    return probed.select(
        *rows.columns,
        F.col("bloom_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_col),
    )


def add_exclusive_prefix_sum(
    rows: DataFrame, group_col: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, ordered by ``stripe`` and then ``order``.

    Stripes are summed in parallel, so a skewed group sends only one row per stripe to a single task.
    """
    stripe_totals = rows.groupBy(group_col, "stripe").agg(F.sum(value).alias("total"))
    stripe_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stripe")
    ) - F.col("total")
    offsets = stripe_totals.select(group_col, "stripe", stripe_offset.alias(name))
    running_window = (
        Window.partitionBy(group_col, "stripe")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(offsets, [group_col, "stripe"]).withColumn(
        name, F.col(name) + F.sum(value).over(running_window) - value
    )


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Callable[[], T]:
    """Return a getter that evaluates ``build(*arguments)`` once per Python worker and caches it across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build
