"""Join, ranking and partitioning helpers that preserve parallelism under data skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import hash_bucket
from matinee.runtime.scratch import materialize

COPIES_PER_RUN = 250_000
TILES_PER_TASK = 16
N_BUCKETS = 4_096
MOST_BROADCAST_KEYS = 1_000_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys adaptive query execution (AQE) can always split across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream step depends on the join's partitioning. A plain join to a per-key aggregate, or one
    followed by a grouping on the same key, does not qualify and sends a hot key to a single task.
    Joining on ``greatest(key, key)`` compares the same values but hides the partitioning from the planner.
    There is no broadcast hint: Spark broadcasts a side only when it finds it small enough.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = [
        F.expr(f"greatest({key}, {key}) = greatest({alias}, {alias})")
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Mark a narrow table with one row per key as the build side of a shuffled hash join.

    The probe side is then streamed instead of sorted, so it is not buffered in memory.
    """
    return lookup.hint("shuffle_hash")


def semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``lookup``, deduplicating the lookup keys first."""
    return skew_join(rows, lookup.select(key).distinct(), key, "left_semi")


def adaptive_semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Like ``semi_join``, but count the keys first and broadcast them if there are few enough.

    Otherwise Spark has often already shuffled all the rows by the time it detects a small key set.
    """
    keys = materialize(lookup.select(key).distinct())
    return skew_join(
        rows,
        F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def rebalance_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key while allowing AQE to split skewed partitions.

    Downstream partial aggregation then reduces the data within each task, which would otherwise hold most keys.
    """
    return (
        rows.withColumn("_place", F.greatest(key, key))
        .hint("rebalance", "_place")
        .drop("_place")
    )


def bucket_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the key's hash bucket as ``shelf`` and sort by it, so that ``lookup_bucketed`` can skip most files.

    A skewed bucket is split across several tasks.
    """
    bucketed = rows.withColumn("shelf", hash_bucket(N_BUCKETS, key))
    return bucketed.repartitionByRange(
        "shelf", F.xxhash64(*rows.columns)
    ).sortWithinPartitions("shelf")


def lookup_bucketed(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows matching ``keys`` from stored ``bucket_by_key`` output, reading only those keys' buckets."""
    buckets = [
        str(bucket)
        for (bucket,) in keys.select(hash_bucket(N_BUCKETS, key)).distinct().collect()
    ]
    return semi_join(
        table.filter(f"shelf IN ({', '.join(buckets) or 'NULL'})"), keys, key
    ).drop("shelf")


def top_per_group(
    rows: DataFrame, group: str | Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top k rows per group with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    rows: DataFrame, group: str | Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    return top_per_group(rows, group, order, 1).drop("rank")


def global_top_k(rows: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top k rows with a 1-based ``rank``. Only those rows are ranked in a single partition."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def number_duplicates(
    rows: DataFrame, *, run_length: int = COPIES_PER_RUN
) -> DataFrame:
    """Add a 1-based ``copy_no`` that distinguishes exact duplicates regardless of row order.

    Duplicates are counted before the shuffle and exploded afterwards in chunks of ``run_length``.
    Chunks after the first are repartitioned beforehand, so no single task explodes a huge group.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
    overflow_starts = F.sequence(
        F.lit(run_length + 1).cast("bigint"), "n_copies", F.lit(run_length)
    )
    overflow_chunks = counts.filter(F.col("n_copies") > run_length).withColumn(
        "start", F.explode(overflow_starts)
    )
    chunks = counts.withColumn("start", F.lit(1)).unionByName(
        overflow_chunks.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "start"
        )
    )
    copy_numbers = F.sequence(
        "start", F.least(F.col("start") + (run_length - 1), "n_copies")
    )
    return chunks.select(*rows.columns, F.explode(copy_numbers).alias("copy_no"))


def compute_task_count(
    spark: SparkSession, work: float, *, least_each: float, most_each: float
) -> int:
    """Return a task count of one per core, adjusted to keep the work per task within the given bounds."""
    target_tasks = min(spark.sparkContext.defaultParallelism, int(work / least_each))
    return max(1, target_tasks, ceil(work / most_each))


def group_by_tile(rows: DataFrame, n_tiles: int) -> GroupedData:
    """Group by ``tile``, an id below ``n_tiles``, distributing the tiles evenly across tasks."""
    return repartition_by_tile(rows, n_tiles).groupBy("tile")


def repartition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
    """Repartition by ``tile``, with roughly the same number of tiles in each partition.

    Tiles are small but compute-intensive, so Spark's size-based partitioning would create too few tasks.
    """
    n_tasks = compute_task_count(
        rows.sparkSession, n_tiles, least_each=1, most_each=TILES_PER_TASK
    )
    return rows.repartitionById(n_tasks, "tile")
