"""Jobs that build and inspect movie and crew metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import catalog, graph
from matinee.operators.ratings import RATING_COLUMNS
from matinee.plans.inputs import TableSource, Inputs
from matinee.runtime.scaling import skew_join, semi_join
from matinee.sources.store import Store


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's title."""
    return Inputs(spark, data_dir).movies.select("movie_id", "title")


def lookup_titles(
    spark: SparkSession, data_dir: str, *, answers: TableSource = None
) -> DataFrame:
    """List the title of each distinct movie that new users were asked about."""
    inputs = Inputs(spark, data_dir, answers=answers)
    return semi_join(inputs.movies, inputs["answers"], "movie_id").select(
        "movie_id", "title"
    )


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's genres into an array."""
    return catalog.movie_genres(Inputs(spark, data_dir).movies)


def clean_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw crew credits into sets of directors and writers per IMDb id."""
    return catalog.clean_crew(Inputs(spark, data_dir)["crew"])


def movie_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sets of directors and writers to movie ids through the ``links`` mapping table."""
    return Inputs(spark, data_dir).crews


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each movie's tag scores into an array ordered by tag."""
    return catalog.tag_vectors(Inputs(spark, data_dir)["genome_scores"])


def movie_features(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the ``movie_features`` table of genres, directors, writers and tag scores for movies that have all four."""
    store = Store(spark, store_dir)
    store.replace("movie_features", Inputs(spark, data_dir).features())
    store.commit()
    return store.read("movie_features")


def first_movies(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Preview the first n rows of the feature table, ordered by movie id."""
    return (
        Inputs(spark, data_dir).features(tag_scores=False).orderBy("movie_id").limit(n)
    )


def first_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's first row as a smoke test of the input joins."""
    return first_movies(spark, data_dir, n=1)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which movies the feature table drops, which inputs they are missing, and their rating counts."""
    inputs = Inputs(spark, data_dir)
    return catalog.feature_coverage(
        inputs.movies,
        inputs["links"],
        inputs["crew"],
        inputs["genome_scores"],
        inputs.ratings,
    )


def rated_movie_features(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int | None = None,
    tag_scores: bool = False
) -> DataFrame:
    """Join movie features to ratings, optionally filtered to one user. ``tag_scores`` adds the full ``tags`` column."""
    inputs = Inputs(spark, data_dir)
    ratings = (
        inputs.ratings
        if user_id is None
        else inputs.ratings.filter(F.col("user_id") == user_id)
    )
    features = inputs.features(tag_scores=tag_scores)
    if tag_scores:
        features = features.withColumn("n_tags", F.size("tags"))
    return skew_join(ratings.select(*RATING_COLUMNS), features, "movie_id")


def crew_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, like count and mean rating of each director's and writer's movies."""
    inputs = Inputs(spark, data_dir)
    return catalog.crew_rating_stats(inputs.ratings, inputs.crews)


def crew_related_movies(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Find each movie's top n related movies by director and writer overlap."""
    return graph.crew_related_movies(Inputs(spark, data_dir).crews, n)


def crew_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of movies linked by shared directors or writers."""
    return graph.crew_components(Inputs(spark, data_dir).crews)
