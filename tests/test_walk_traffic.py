"""Tests that a random walk shuffles probability mass per movie rather than per user."""

import random

from matinee.plans import neighbors, neighbors_sql
from tests.support import assert_matches_sql, measure_shuffle_bytes, write_tables


def test_per_user_probability_mass_is_not_shuffled(spark, tmp_path):
    n_users, n_query_users, n_steps = 20_000, 30, 5
    rng = random.Random(9)
    ratings = [
        (user, movie, 4.0)
        for user in range(n_users)
        for movie in rng.sample(range(-5, 45), 4)
    ]
    answers = [(i, i // 4, rng.randrange(45), 4.0) for i in range(4 * n_query_users)]
    input_dir = write_tables(tmp_path, ratings=ratings, answers=answers)

    def run_random_walk():
        actual_df = neighbors.recommend_random_walk(spark, input_dir, steps=n_steps)
        assert_matches_sql(
            actual_df, neighbors_sql.RANDOM_WALK_RECOMMENDATIONS, input_dir
        )

    assert (
        measure_shuffle_bytes(spark, run_random_walk)
        < 2 * n_users * n_query_users * n_steps
    )
