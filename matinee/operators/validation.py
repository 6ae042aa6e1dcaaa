"""Data quality checks that label each rating as clean or with its failure reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite
from matinee.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    latest_first,
)
from matinee.runtime.scaling import skew_join

VERDICTS = (
    "missing_id",
    "no_rating",
    "out_of_range",
    "unknown_movie",
    "repeated",
    "clean",
)


def validate_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Label each raw row with the first verdict in ``VERDICTS`` that applies.

    Among otherwise valid ratings for a user-movie pair, the latest is "clean" and the rest are "repeated".
    Duplicates are detected in two stages: within each input partition, then globally across the remaining
    rows. This keeps a single task from having to sort all duplicates of a skewed key.
    """
    known_movies = movies.select("movie_id", F.lit(True).alias("known"))
    failure_reason = (
        F.when(F.isnull("user_id") | F.isnull("movie_id"), "missing_id")
        .when(F.isnull("rating") | ~is_finite("rating"), "no_rating")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(F.isnull("known"), "unknown_movie")
    )
    dedup_window = Window.partitionBy(*USER_MOVIE_KEY, "verdict", "heat").orderBy(
        *latest_first()
    )
    dedup_verdict = F.coalesce(
        "verdict", F.when(F.row_number().over(dedup_window) > 1, "repeated")
    )
    return (
        skew_join(
            raw_ratings.withColumn("heat", F.spark_partition_id()),
            known_movies,
            "movie_id",
            "left",
        )
        .select(*RATING_COLUMNS, "rated_at", "heat", failure_reason.alias("verdict"))
        .withColumn("verdict", dedup_verdict)
        .withColumn("heat", F.when(F.isnotnull("verdict"), F.col("heat")))
        .select(
            *RATING_COLUMNS,
            "rated_at",
            F.coalesce(dedup_verdict, F.lit("clean")).alias("verdict")
        )
    )


def count_verdicts(validated_ratings: DataFrame) -> DataFrame:
    """Return ``verdict, n_rows, n_users`` for every verdict, including those with no rows."""
    counts = validated_ratings.groupBy("verdict").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
    verdicts = validated_ratings.sparkSession.tvf.explode(F.lit(list(VERDICTS))).toDF(
        "verdict"
    )
    return verdicts.join(counts, "verdict", "left").fillna(0)
