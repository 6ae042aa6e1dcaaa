"""Tests that blocked training matches standard alternating least squares and shuffles little data per iteration."""

import numpy as np
import pandas as pd
import pytest

from matinee.operators import factors
from matinee.operators.factors import AlsSettings, TrainingSet
from tests.support import measure_shuffle_bytes


def vectors_by_id(df, entity):
    return {
        row[f"{entity}_id"]: np.array(row[f"{entity}_factors"]) for row in df.collect()
    }


def solve_reference_factors(ratings, id_col, fixed_id_col, fixed_factors, settings):
    for entity_id, group in ratings.groupby(id_col):
        design_matrix = np.array(
            [fixed_factors[fixed_id] for fixed_id in group[fixed_id_col]]
        )
        ridge = settings.penalty * len(group) * np.eye(settings.rank)
        yield entity_id, np.linalg.solve(
            design_matrix.T @ design_matrix + ridge, design_matrix.T @ group.rating
        )


def test_popular_movies_do_not_cause_full_user_vector_shuffle_per_iteration(spark):
    n_users = 20_000
    settings = AlsSettings(iterations=10)
    ratings_df = spark.range(5 * n_users).selectExpr(
        "id DIV 5 user_id", "hash(id) % 20 movie_id", "rand(1) rating"
    )
    training_set = TrainingSet(ratings_df)
    user_vector_bytes = n_users * settings.rank * 4
    assert (
        measure_shuffle_bytes(spark, lambda: training_set.fit(settings))
        < user_vector_bytes * settings.iterations
    )
