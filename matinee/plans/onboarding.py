"""Jobs that collect new users' initial ratings from questionnaires and personal lists."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.numbers import DEFAULT_SEED
from matinee.operators import catalog, lists, onboarding, ratings
from matinee.plans.inputs import TableSource, Inputs


def questionnaire(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int | None = None,
    questions: int = onboarding.N_QUESTIONS,
    pool_size: int = ratings.POOL_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample popular movies to rate, for the given user or by default for every user in the answers table."""
    inputs = Inputs(spark, data_dir)
    users = (
        inputs["answers"]
        if user_id is None
        else spark.range(user_id, user_id + 1).toDF("user_id")
    )
    sampled_movies = onboarding.sample_questionnaires(
        users, inputs.ratings, questions=questions, pool_size=pool_size, seed=seed
    )
    return catalog.with_titles(sampled_movies, inputs.movies, "left")


def new_user_ratings(
    spark: SparkSession, data_dir: str, *, answers: TableSource = None
) -> DataFrame:
    """Deduplicate questionnaire answers to one rating per new user and movie, and add the ``liked`` flag."""
    return ratings.mark_liked(
        Inputs(spark, data_dir, answers=answers).new_ratings.drop("answer_id")
    )


def ratings_by_imdb_id(
    spark: SparkSession, data_dir: str, *, external_ratings: TableSource = None
) -> DataFrame:
    """Match personal rating lists to movies by IMDb id; unmatched rows get a null ``movie_id``."""
    inputs = Inputs(spark, data_dir, external_ratings=external_ratings)
    return lists.match_ratings_by_imdb_id(inputs["external_ratings"], inputs["links"])


def ratings_by_title(
    spark: SparkSession, data_dir: str, *, title_ratings: TableSource = None
) -> DataFrame:
    """Match personal rating lists to movies by user-entered title, ignoring case, year and article."""
    inputs = Inputs(spark, data_dir, title_ratings=title_ratings)
    return lists.match_ratings_by_title(inputs["title_ratings"], inputs.movies)


def suggest_title_matches(
    spark: SparkSession, data_dir: str, *, title_ratings: TableSource = None
) -> DataFrame:
    """Suggest catalogue movies at Levenshtein distance 1 from each unmatched user-entered title."""
    inputs = Inputs(spark, data_dir, title_ratings=title_ratings)
    return lists.suggest_title_matches(inputs["title_ratings"], inputs.movies)
