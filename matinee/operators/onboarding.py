"""Build questionnaires of popular movies for new users and convert their answers to ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import DEFAULT_SEED, deterministic_uniform
from matinee.operators.ratings import (
    USER_MOVIE_KEY,
    POOL_SIZE,
    RATING_COLUMNS,
    most_rated,
    filter_usable_ratings,
)
from matinee.runtime.scaling import skew_join, first_per_group, top_per_group

# Number of movies in a new user's questionnaire.
N_QUESTIONS = 40


def sample_questionnaires(
    users: DataFrame,
    ratings: DataFrame,
    *,
    questions: int = N_QUESTIONS,
    pool_size: int = POOL_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a separate uniform sample of the most rated movies for each user.

    Output columns: ``user_id, question_no, movie_id``.
    """
    pool = most_rated(ratings, pool_size).select(F.collect_list("movie_id")).scalar()
    keyed_movies = F.transform(
        "pool",
        lambda movie: F.struct(
            deterministic_uniform(seed, "user_id", movie), movie.alias("movie_id")
        ),
    )
    return (
        users.select("user_id")
        .distinct()
        .withColumn("pool", pool)
        .select(
            "user_id", F.posexplode(F.slice(F.sort_array(keyed_movies), 1, questions))
        )
        .select("user_id", (F.col("pos") + 1).alias("question_no"), "col.movie_id")
    )


def get_latest_valid_answers(answers: DataFrame) -> DataFrame:
    """``answer_id, user_id, movie_id, rating``: each user's last usable answer per movie.

    A correction replaces an earlier answer, but skipping the question later erases nothing.
    """
    return first_per_group(
        filter_usable_ratings(answers).select("answer_id", *RATING_COLUMNS),
        USER_MOVIE_KEY,
        [F.desc("answer_id")],
    )


def hold_out_last(valid_answers: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Split valid, deduplicated answers into each user's earlier answers and a holdout of their last n."""
    holdout = top_per_group(
        valid_answers, "user_id", [F.desc("answer_id"), "movie_id"], n
    ).drop("rank")
    return (
        skew_join(
            valid_answers, holdout.select(USER_MOVIE_KEY), USER_MOVIE_KEY, "left_anti"
        ),
        holdout,
    )


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union existing and new ratings without deduplicating, adding an ``is_new`` flag."""
    existing = ratings.select(*RATING_COLUMNS, F.lit(False).alias("is_new"))
    return existing.unionByName(
        new_ratings.select(*RATING_COLUMNS, F.lit(True).alias("is_new"))
    )
