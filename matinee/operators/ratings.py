"""Clean, mean-center and aggregate ratings.

Operators expect the output of ``filter_usable_ratings`` unless they ask for raw ratings. Repeated
ratings for the same user and movie are not deduplicated unless a function says otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import TOLERANCE, is_finite, snap_to_zero
from matinee.runtime.scaling import skew_join, first_per_group, global_top_k

RATING_COLUMNS = ("user_id", "movie_id", "rating")
USER_MOVIE_KEY = ["user_id", "movie_id"]

# The latest rating for a user and movie sorts highest on these columns. A null timestamp counts as oldest.
RECENCY_COLUMNS = ("rated_at", "rating")

# Bounds of the star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Number of most rated movies that questionnaires are sampled from.
POOL_SIZE = 200


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and movie ids and a finite rating. The rating's range is not checked."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("movie_id") & is_finite("rating")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user, returning ``user_id, n_ratings, mean_rating``."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def with_user_mean(
    ratings: DataFrame, reference_ratings: DataFrame | None = None
) -> DataFrame:
    """Add ``user_mean``, computed from ``reference_ratings`` if given; users missing from it are dropped.

    Uses an aggregate and a join because a window would put all of a user's rows in one task.
    """
    means = user_means(ratings if reference_ratings is None else reference_ratings)
    return skew_join(
        ratings,
        means.select("user_id", F.col("mean_rating").alias("user_mean")),
        "user_id",
    )


def centered_rating() -> Column:
    return snap_to_zero(F.col("rating") - F.col("user_mean"))


def is_liked() -> Column:
    """Check whether a rating is at or above the user's mean. If a user's ratings are all equal, all are liked."""
    return F.col("rating") >= F.col("user_mean") - TOLERANCE


def center_ratings(
    ratings: DataFrame, reference_ratings: DataFrame | None = None
) -> DataFrame:
    """Add ``centered``, the rating minus the user's mean, to remove user bias."""
    return (
        with_user_mean(ratings, reference_ratings)
        .withColumn("centered", centered_rating())
        .drop("user_mean")
    )


def mark_liked(
    ratings: DataFrame, reference_ratings: DataFrame | None = None
) -> DataFrame:
    """Add the boolean column ``liked``."""
    return (
        with_user_mean(ratings, reference_ratings)
        .withColumn("liked", is_liked())
        .drop("user_mean")
    )


def liked_ratings(ratings: DataFrame) -> DataFrame:
    return with_user_mean(ratings).filter(is_liked()).drop("user_mean")


def distinct_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with a liked rating."""
    return liked_ratings(ratings).select(USER_MOVIE_KEY).distinct()


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per movie, returning ``movie_id, n_ratings``."""
    return ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))


def top_by_count(counts: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    """Rank ``movie_id, n_ratings`` rows by rating count and return the top n, breaking ties by lowest id."""
    return global_top_k(counts, [F.desc("n_ratings"), "movie_id"], n).select(
        "rank", "movie_id", "n_ratings"
    )


def most_rated(ratings: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    return top_by_count(rating_counts(ratings), n)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per movie, returning ``movie_id, n_ratings, n_users, mean_rating``."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )


def most_active_user(ratings: DataFrame) -> Column:
    """Return the id of the user with the most ratings as a scalar subquery, breaking ties by lowest id."""
    return (
        user_means(ratings)
        .orderBy(F.desc("n_ratings"), "user_id")
        .limit(1)
        .select("user_id")
        .scalar()
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings per user and movie, keeping the latest by ``RECENCY_COLUMNS``."""
    return first_per_group(ratings, USER_MOVIE_KEY, latest_first())


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union rows keyed by ``user_id`` and rows keyed by ``movie_id`` into one DataFrame keyed by ``side, id``."""

    def with_side_key(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnRenamed(f"{side}_id", "id").select(
            F.lit(side).alias("side"), "*"
        )

    return with_side_key(users, "user").unionByName(with_side_key(movies, "movie"))


def latest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]
