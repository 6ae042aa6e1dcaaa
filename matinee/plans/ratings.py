"""Jobs that prepare and summarise ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import DEFAULT_SEED
from matinee.operators import biases, catalog, ratings, sketches, splits
from matinee.operators.ratings import POOL_SIZE, RATING_COLUMNS
from matinee.plans.inputs import Inputs
from matinee.sources.store import Store

PERCENTILES = (10, 25, 50, 75, 90, 99)


def sql_view(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = "SELECT user_id, movie_id, rating FROM ratings",
    tables: str = "ratings",
) -> DataFrame:
    """Register the raw tables named in comma-separated ``tables`` as temp views, and run an SQL statement."""
    inputs = Inputs(spark, data_dir)
    for name in tables.split(","):
        inputs[name].createOrReplaceTempView(name)
    return spark.sql(statement)


def user_ratings(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Return a user's full rating history with titles, defaulting to the user with the most ratings."""
    inputs = Inputs(spark, data_dir)
    target_user_id = (
        ratings.most_active_user(inputs.ratings) if user_id is None else user_id
    )
    history = catalog.with_titles(
        inputs.ratings.filter(F.col("user_id") == target_user_id), inputs.movies, "left"
    )
    return history.select("user_id", "movie_id", "title", "rating", "rated_at")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean; the mean converts centred scores back to star ratings."""
    return ratings.user_means(Inputs(spark, data_dir).ratings)


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each user's mean from their ratings to make them comparable across users."""
    return ratings.center_ratings(
        Inputs(spark, data_dir).ratings.select(*RATING_COLUMNS)
    )


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ratings at or above the user's mean."""
    return ratings.liked_ratings(
        Inputs(spark, data_dir).ratings.select(*RATING_COLUMNS)
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = splits.TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each rating to the training or test set; deterministic for a given seed."""
    return splits.train_test_split(Inputs(spark, data_dir).ratings, train_share, seed)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's ratings."""
    return ratings.rating_counts(Inputs(spark, data_dir).ratings)


def most_rated(spark: SparkSession, data_dir: str, *, n: int = POOL_SIZE) -> DataFrame:
    """Rank the most rated movies, from which questionnaires are sampled. Unknown movies have a null title."""
    inputs = Inputs(spark, data_dir)
    top_movies = catalog.with_titles(
        ratings.most_rated(inputs.ratings, n), inputs.movies, "left"
    )
    return top_movies.select("rank", "movie_id", "title", "n_ratings")


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user count and mean rating for each rated movie in the catalogue."""
    inputs = Inputs(spark, data_dir)
    return inputs.movies.select("movie_id", "title").join(
        ratings.movie_rating_stats(inputs.ratings), "movie_id"
    )


def genre_top_movies(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the ``n`` movies liked by the most users in each genre, for cold-start recommendations."""
    inputs = Inputs(spark, data_dir)
    return catalog.genre_top_movies(inputs.ratings, inputs.movies, n)


def rating_biases(spark: SparkSession, data_dir: str, *, passes: int = 10) -> DataFrame:
    """Estimate user and movie bias terms by alternating updates."""
    return biases.rating_biases(Inputs(spark, data_dir).ratings, passes)


def approx_most_rated(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter movies with at least the given share of all ratings, using a fixed-size sketch."""
    return sketches.find_heavy_hitter_movies(Inputs(spark, data_dir).ratings, share)


def approx_genre_audience(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Estimate each genre's distinct users per year and overall, and store the sketches as ``genre_audiences``."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    store.replace(
        "genre_audiences",
        sketches.build_audience_sketches(inputs.ratings, inputs.movies),
    )
    store.commit()
    return sketches.estimate_audience_sizes(store.read("genre_audiences"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rating counts per user and per movie to measure sparsity and skew."""
    return sketches.compute_activity_quantiles(
        Inputs(spark, data_dir).ratings, PERCENTILES
    )
