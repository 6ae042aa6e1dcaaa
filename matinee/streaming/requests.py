"""Streaming queries that process questionnaire answers and comparison requests against static tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matinee.operators import content, tastes
from matinee.operators.onboarding import get_latest_valid_answers
from matinee.operators.ratings import (
    RATING_COLUMNS,
    distinct_liked_pairs,
    filter_usable_ratings,
)
from matinee.runtime.scaling import skew_join, lookup_bucketed, bucket_by_key
from matinee.runtime.scratch import materialize, materialize_all
from matinee.sources.store import Store
from matinee.streaming.sink import build_store_writer


def score_comparison_requests(
    requests: DataFrame, features: DataFrame, folder: str
) -> DataStreamWriter:
    """Append each request to ``comparisons`` with its ``score``, which is null unless both movies have features."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        scored = content.movie_similarity(batch, features, how="left")
        store.append("comparisons", scored.select(*batch.columns, "score"))

    return build_store_writer(requests, folder, "comparisons", process_batch)


def maintain_neighbor_lists(
    answers: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    k: int = tastes.DEFAULT_N_NEIGHBORS,
) -> DataStreamWriter:
    """Maintain the movies liked by each respondent's nearest neighbors. Read them with ``read_neighbor_lists``.

    Existing users' taste vectors and likes are computed once. Each batch is appended to ``answers``, and only
    its users' lists are recomputed, using their full answer history and only their neighbors' likes.
    """
    existing_tastes, likes = materialize_all(
        tastes.user_tastes(ratings, movies),
        bucket_by_key(distinct_liked_pairs(ratings), "user_id"),
    )

    def deduplicate_and_bucket(rows: DataFrame) -> DataFrame:
        return bucket_by_key(get_latest_valid_answers(rows), "user_id")

    def process_batch(store: Store, batch: DataFrame) -> None:
        changed_users = (
            store.append("answers", batch, deduplicate_and_bucket)
            .select("user_id")
            .distinct()
        )
        latest_answers = get_latest_valid_answers(
            lookup_bucketed(store.read("answers"), changed_users, "user_id")
        )
        new_tastes = materialize(tastes.user_tastes(latest_answers, movies))
        neighbors = materialize(
            tastes.find_nearest_users(new_tastes, existing_tastes, k)
        )
        neighbor_likes = skew_join(
            neighbors, lookup_bucketed(likes, neighbors, "user_id"), "user_id"
        )
        movie_lists = tastes.count_votes(neighbor_likes, movies).select(
            "user_id", "movie_id", "title"
        )
        # Add a placeholder row with a null movie per user, so that an empty list still replaces the old one.
        store.upsert(
            "neighbor_lists",
            movie_lists.unionByName(changed_users, allowMissingColumns=True),
            ["user_id"],
        )

    return build_store_writer(
        filter_usable_ratings(answers).select("answer_id", *RATING_COLUMNS),
        folder,
        "neighbor_lists",
        process_batch,
    )


def read_neighbor_lists(store: Store) -> DataFrame:
    """Return the ``user_id, movie_id, title`` rows last committed by ``maintain_neighbor_lists``."""
    return store.read("neighbor_lists").filter(F.isnotnull("movie_id"))
