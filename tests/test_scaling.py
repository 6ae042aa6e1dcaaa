"""Tests that hot keys are spread across tasks and that plans avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from matinee.operators import ratings, validation
from matinee.plans import catalog, neighbors, onboarding
from matinee.plans import ratings as rating_jobs
from matinee.runtime.scaling import (
    lookup_bucketed,
    number_duplicates,
    bucket_by_key,
    compute_task_count,
    top_per_group,
)
from matinee.runtime.scratch import materialize
from tests.support import assert_rows, get_physical_plan, settings

# Scale down the thresholds so that a few hundred thousand rows behave like a large table.
LARGE_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}
N_ROWS = 300_000


@pytest.fixture
def lopsided(spark):
    """Yield skewed ratings in which one user-movie pair accounts for a third of the rows."""
    is_hot = F.col("id") % 3 == 0
    with settings(spark, LARGE_CLUSTER):
        yield spark.range(0, N_ROWS, 1, 32).select(
            F.when(is_hot, 0).otherwise(F.col("id") % 5_000).alias("user_id"),
            F.when(is_hot, 0).otherwise(F.col("id") % 701).alias("movie_id"),
            (1 + 4 * F.rand(1)).alias("rating"),
            F.lit(None).cast("timestamp_ntz").alias("rated_at"),
        )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_centering_spreads_hot_user_across_tasks(lopsided):
    assert largest_task_share(ratings.center_ratings(lopsided)) < 0.1


def test_skew_join_is_split_even_before_group_by_on_join_key(lopsided):
    totals_df = (
        ratings.center_ratings(lopsided)
        .groupBy("user_id")
        .agg(F.sum("centered").alias("total"))
    )
    assert max(abs(row.total) for row in totals_df.collect()) < 1e-6
    assert "skew=true" in get_physical_plan(totals_df)


def test_validation_spreads_hot_pair_across_tasks(spark, lopsided):
    validated_df = validation.validate_ratings(
        lopsided, spark.range(701).toDF("movie_id")
    )
    assert largest_task_share(validated_df) < 0.15
    assert (
        validated_df.where("verdict = 'clean'").count()
        == lopsided.select(ratings.USER_MOVIE_KEY).distinct().count()
    )


def test_duplicate_numbering_is_spread_across_tasks(spark):
    df = spark.range(10_003).select(
        F.greatest(F.col("id") - 10_000, F.lit(0)).alias("value")
    )
    numbered_df = number_duplicates(df, run_length=100)
    assert_rows(
        numbered_df, [*[(0, copy_no) for copy_no in range(1, 10_002)], (1, 1), (2, 1)]
    )
    assert largest_task_share(numbered_df) < 2.5 / spark.sparkContext.defaultParallelism


def test_top_per_group_applies_partial_limit_before_shuffle(lopsided):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(top_per_group(lopsided, "user_id", ["rating"], 3)),
    )


def test_bucketed_lookup_of_few_keys_avoids_full_scan(spark):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    likes_df = spark.range(1_000_000).selectExpr(
        "id % 50000 AS user_id", "xxhash64(id) AS movie_id"
    )
    bucketed_df = materialize(bucket_by_key(likes_df, "user_id"))
    non_vectored_df = spark.read.option(
        "parquet.hadoop.vectored.io.enabled", "false"
    ).parquet(*bucketed_df.inputFiles())
    bytes_before_scan = get_bytes_read()
    non_vectored_df.agg(*map(F.max, bucketed_df.columns)).collect()
    bytes_after_scan = get_bytes_read()
    assert (
        len(
            lookup_bucketed(
                non_vectored_df, spark.range(3).toDF("user_id"), "user_id"
            ).collect()
        )
        == 60
    )
    assert (
        get_bytes_read() - bytes_after_scan < (bytes_after_scan - bytes_before_scan) / 4
    )


def test_task_count_stays_within_both_bounds(spark):
    counts = [
        compute_task_count(spark, work, least_each=10, most_each=10**6)
        for work in (0, 19, 10**6, 10**12)
    ]
    assert counts == [1, 1, spark.sparkContext.defaultParallelism, 10**6]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(rating_jobs.user_means(spark, small_dir))
    assert "LessThan(rating,Infinity)" in plan
    assert "rated_at" not in plan
    assert "EqualTo(user_id,17)" in get_physical_plan(
        rating_jobs.user_ratings(spark, small_dir, user_id=17)
    )
    assert "relevance" not in get_physical_plan(
        catalog.rated_movie_features(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        onboarding.questionnaire,
        onboarding.suggest_title_matches,
        neighbors.user_similarity,
        neighbors.co_liked_movies,
    ],
)
def test_plans_avoid_cross_joins_and_broadcasts(spark, small_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "CartesianProduct|Broadcast|BatchEvalPython",
            get_physical_plan(job(spark, small_dir)),
        )
