"""Tests that recommending from personal lists does not shuffle ratings or vectors of users without a list."""

import pytest

from matinee.operators import factors
from matinee.operators.factors import AlsSettings, FactorModel
from matinee.plans.factors import recommend_from_lists
from matinee.runtime import scaling
from tests.support import (
    measure_shuffle_bytes,
    make_df,
    collect_sorted_rows,
    settings,
    write_tables,
)


def test_only_list_owner_rows_are_shuffled_after_training(spark, tmp_path, monkeypatch):
    n_ratings, actual = 400_000, []
    movies = [(movie_id, f"Movie {movie_id}") for movie_id in range(9)]
    input_dir = write_tables(
        tmp_path, movies=movies, title_ratings=[(0, "Movie 8", 5.0)]
    )
    ratings_df = spark.range(n_ratings).selectExpr(
        "id DIV 4 user_id", "id % 9 movie_id", "3D rating"
    )
    ratings_df.selectExpr("*", "cast(NULL AS timestamp_ntz) rated_at").write.parquet(
        f"{input_dir}/ratings.parquet"
    )
    model = FactorModel(
        spark.range(n_ratings // 4).selectExpr(
            "id user_id", "4L n_ratings", "3D user_mean", "array(1F) user_factors"
        ),
        spark.range(9).selectExpr(
            "id movie_id", "9L n_ratings", "array(float(id)) movie_factors"
        ),
        AlsSettings(rank=1),
    )
    monkeypatch.setattr(factors, "train", lambda *_: model)

    def recommend():
        actual.extend(
            collect_sorted_rows(
                recommend_from_lists(spark, input_dir), "user_id", "rank", "movie_id"
            )
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(spark, recommend) < n_ratings
    assert actual == [(0, 1, 7), (0, 2, 6), (0, 3, 5), (0, 4, 4)]


@pytest.mark.parametrize("most_keys", [1, 10])
def test_semi_join_keeps_duplicates_and_drops_null_keys_at_any_broadcast_limit(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(scaling, "MOST_BROADCAST_KEYS", most_keys)
    df = make_df(spark, "ratings", [(1, 5), (1, 5), (2, 6), (None, 7), (3, 8)])
    keys_df = make_df(spark, "ratings", [(1,), (1,), (None,), (3,), (4,)])
    assert collect_sorted_rows(
        scaling.adaptive_semi_join(df, keys_df, "user_id"), "user_id", "movie_id"
    ) == [(1, 5), (1, 5), (3, 8)]
