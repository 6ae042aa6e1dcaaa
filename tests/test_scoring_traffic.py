"""Tests that held-out ratings are scored exactly, without shuffling a factor vector per rating."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matinee.functions.matrices import matrix_to_list_array
from matinee.operators import factors
from matinee.operators.factors import AlsSettings, FactorModel
from tests.support import (
    measure_shuffle_bytes,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.test_scaling import LARGE_CLUSTER, largest_task_share

N_RATINGS = 16_000
N_USERS = 1_000
N_MOVIES = 600
N_POPULAR = 200
USER_MEAN = 3.0
SETTINGS = AlsSettings(rank=64)
VECTOR_PER_RATING_BYTES = N_RATINGS * SETTINGS.rank * 4
USER_FACTORS = (
    np.random.default_rng(1).normal(size=(N_USERS, SETTINGS.rank)).astype(np.float32)
)
MOVIE_FACTORS = (
    np.random.default_rng(2).normal(size=(N_MOVIES, SETTINGS.rank)).astype(np.float32)
)


@pytest.fixture
def model(spark):
    """Build a random factor model. Movie 0 has the most ratings; IDs from ``N_POPULAR`` up have fewer than 64."""
    users = {
        "user_id": np.arange(N_USERS),
        "n_ratings": np.full(N_USERS, 20),
        "user_mean": np.full(N_USERS, USER_MEAN),
        "user_factors": matrix_to_list_array(USER_FACTORS),
    }
    counts = 64 * N_POPULAR // np.arange(1, N_MOVIES + 1)
    movies = {
        "movie_id": np.arange(N_MOVIES),
        "n_ratings": counts,
        "movie_factors": matrix_to_list_array(MOVIE_FACTORS),
    }
    return FactorModel(
        spark.createDataFrame(pa.table(users)),
        spark.createDataFrame(pa.table(movies)),
        SETTINGS,
    )


@pytest.fixture
def recent():
    """Build ratings, mostly of popular movies, with expected scores. User -1 and movie -1 are not in the model."""
    rng = np.random.default_rng(3)
    user_ids = rng.integers(-1, N_USERS, N_RATINGS)
    movie_ids = rng.integers(
        -1, np.where(rng.random(N_RATINGS) < 0.9, N_POPULAR, N_MOVIES)
    )
    pdf = pd.DataFrame(
        {
            "user_id": user_ids,
            "movie_id": movie_ids,
            "rating": rng.integers(1, 11, N_RATINGS) / 2,
        }
    )
    predictions = np.einsum(
        "ij,ij->i", USER_FACTORS[user_ids], MOVIE_FACTORS[movie_ids], dtype=float
    )
    predictions[(user_ids < 0) | (movie_ids < 0)] = np.nan
    pdf = pdf.assign(centered=pdf.rating - USER_MEAN, prediction=predictions)
    return pdf.assign(squared_error=(pdf.centered - pdf.prediction) ** 2).sort_values(
        list(pdf.columns)
    )


@pytest.fixture
def run_job(spark, model, recent, tmp_path, monkeypatch):
    """Stub training with the random model and provide a runner that returns a job's rows and shuffle bytes."""
    monkeypatch.setattr(factors, "train", lambda *_: model)
    ratings = [
        (row.user_id, row.movie_id, row.rating, datetime(2024, 1, 1))
        for row in recent.itertuples()
    ]
    input_dir = write_tables(tmp_path, ratings=ratings)

    def run(job):
        results = []
        with settings(spark, LARGE_CLUSTER):
            shuffle_bytes = measure_shuffle_bytes(
                spark,
                lambda: results.append(
                    job(spark, input_dir, settings=SETTINGS).toArrow()
                ),
            )
        return results[0], shuffle_bytes

    return run


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("room", "n_broadcast"), [(0, []), (30, [25]), (N_MOVIES, [N_POPULAR])]
)
def test_popular_movie_broadcast_respects_limit_and_preserves_rows(
    spark, model, monkeypatch, how, room, n_broadcast
):
    original_broadcast = factors.F.broadcast
    sizes = []
    monkeypatch.setattr(
        factors.F,
        "broadcast",
        lambda df: sizes.append(df.count()) or original_broadcast(df),
    )
    monkeypatch.setattr(
        factors,
        "MOST_BROADCAST_BYTES",
        room * (factors.VECTOR_OVERHEAD_BYTES + 4 * SETTINGS.rank),
    )
    pairs = [
        (user, movie)
        for user in (None, -1, 0, 7)
        for movie in (None, -1, 0, 24, 25, N_POPULAR - 1, N_POPULAR)
    ]
    pairs_df = spark.createDataFrame(2 * pairs, "user_id bigint, movie_id bigint")
    actual_df = model.predict_many(pairs_df, how)
    expected_df = model.predict(pairs_df, how)
    assert sizes == n_broadcast
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_scoring_spreads_hot_pair_across_tasks(spark, model):
    user_expr = f"if(id % 3 = 0, 0, id % {N_USERS}) user_id"
    movie_expr = f"if(id % 3 = 0, 0, id % {N_POPULAR + 11}) movie_id"
    with settings(spark, LARGE_CLUSTER):
        pairs_df = spark.range(0, 300_000, 1, 32).selectExpr(
            user_expr, movie_expr, "rand(1) rating"
        )
        assert (
            largest_task_share(
                model.predict_many(pairs_df).select("rating", "prediction")
            )
            < 0.15
        )
