"""Approximate aggregations using fixed-size sketches, for when exact grouping would shuffle too much data."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.catalog import explode_genres

# 2^14 registers give a distinct count with a relative error of about 0.8 percent.
HLL_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total row count. This many
# counters per potential heavy hitter keep the error below a tenth of the requested share.
COUNTERS_PER_HEAVY_HITTER = 40

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
SUMMARY_GROUPS = 512


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return ``movie_id, estimate, n_total`` for every movie with at least ``min_share`` of all ratings.

    False positives are possible, but none has a share below ``0.8 * min_share``.
    """
    max_results = ceil(1 / (0.8 * min_share))
    n_counters = ceil(COUNTERS_PER_HEAVY_HITTER / min_share)
    agg_exprs = [
        F.expr(f"approx_top_k_accumulate(movie_id, {n_counters}) AS summary"),
        F.count("*").alias("n"),
    ]
    group_sketches = (
        ratings.withColumn("group", F.spark_partition_id() % SUMMARY_GROUPS)
        .groupBy("group")
        .agg(*agg_exprs)
    )
    # Spark's merge fails on a partition with no sketches, so put these few, plus an empty one, in a single partition.
    partial_sketches = (
        group_sketches.drop("group")
        .union(ratings.limit(0).agg(*agg_exprs))
        .repartition(1)
    )
    summary = partial_sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {n_counters}), {max_results}) AS top",
        "sum(n) AS n_total",
    )
    estimates = summary.select(F.inline("top").alias("movie_id", "estimate"), "n_total")
    return estimates.filter(F.col("estimate") >= 0.9 * min_share * F.col("n_total"))


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genre, year, n_ratings, users``, where ``users`` is a mergeable HyperLogLog sketch."""
    dated_ratings = ratings.filter(F.isnotnull("rated_at")).select(
        "user_id", "movie_id", F.year("rated_at").alias("year")
    )
    return (
        explode_genres(dated_ratings, movies, repeats=False)
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        )
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Return ``genre, period, n_ratings, n_users`` per year, plus an "all" rollup from the merged sketches."""
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        )
    )


def compute_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles of rating counts per user and per movie as ``side, percentile, n_ids, n_ratings``."""

    def compute_quantiles(side: str) -> DataFrame:
        quantiles = F.percentile_approx(
            "count", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        )
        return (
            ratings.groupBy(f"{side}_id")
            .count()
            .select(
                F.count("*").alias("n_ids"),
                F.arrays_zip(F.lit(list(percentiles)), quantiles).alias("points"),
            )
            .select("n_ids", F.inline("points").alias("percentile", "n_ratings"))
            .select(F.lit(side).alias("side"), "percentile", "n_ids", "n_ratings")
        )

    return compute_quantiles("user").unionByName(compute_quantiles("movie"))
