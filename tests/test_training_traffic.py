"""Tests that large training runs shuffle their blocks once and never shuffle the randomly initialized vectors."""

from matinee.operators import factors
from matinee.operators.factors import AlsSettings, TrainingSet
from matinee.runtime.scratch import scratch_scope
from tests.support import measure_shuffle_bytes


def test_refit_does_not_reshuffle_cached_blocks(spark, monkeypatch):
    monkeypatch.setattr(factors, "FEWEST_RATINGS_FOR_POSTS", 0)
    n_ratings = 200_000
    ratings_df = spark.range(n_ratings).selectExpr(
        "id % 400 user_id", "hash(id) % 200L movie_id", "rand(1) rating"
    )
    with scratch_scope():
        training_set = TrainingSet(ratings_df)
        model = training_set.fit(AlsSettings(rank=2, iterations=1))
        assert (
            measure_shuffle_bytes(spark, lambda: training_set.refit(model)) < n_ratings
        )


def test_only_solved_user_vectors_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(factors, "FEWEST_RATINGS_FOR_POSTS", 0)
    n_users = 10_000
    settings = AlsSettings(rank=40, iterations=1)
    ratings_df = spark.range(3 * n_users).selectExpr(
        "id DIV 3 user_id", "id % 7 movie_id", "rand(1) rating"
    )
    with scratch_scope():
        training_set = TrainingSet(ratings_df)
        user_vector_bytes = n_users * settings.rank * 4
        assert (
            measure_shuffle_bytes(spark, lambda: training_set.fit(settings))
            < 1.7 * user_vector_bytes
        )
