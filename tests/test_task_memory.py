"""Tests that jobs over all ratings stream rows through each task, holding only per-user or per-movie state."""

import pytest

from matinee.operators import biases, tastes
from matinee.runtime.scaling import rebalance_by_key
from tests.support import make_df, get_physical_plan, settings
from tests.test_scaling import LARGE_CLUSTER


@pytest.fixture
def ratings(spark):
    """Yield unsorted ratings in which user 0 accounts for a third of the rows."""
    with settings(spark, LARGE_CLUSTER):
        user_expr = "if(id % 3 = 0, 0, 1 + id % 2000) AS user_id"
        yield spark.range(0, 90_000, 1, 16).selectExpr(
            user_expr, "id % 701 AS movie_id", "1 + 4 * rand(1) AS rating"
        )


def test_taste_aggregation_colocates_user_rows_without_sort_merge_join(spark, ratings):
    movies_df = make_df(
        spark,
        "movies",
        [(movie, "Title", f"g{movie % 7}|g{movie % 11}") for movie in range(701)],
    )
    assert "SortMergeJoin" not in get_physical_plan(
        tastes.signed_tastes(ratings, movies_df)
    )
    pdf = (
        tastes.explode_liked_genres(ratings, movies_df)
        .selectExpr("user_id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert pdf.groupby("user_id").task.nunique().median() == 1


def test_rebalance_colocates_user_rows_and_splits_hot_keys(ratings):
    pdf = (
        rebalance_by_key(ratings, "user_id")
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    tasks_per_user = pdf.groupby("user_id").task.nunique()
    assert (len(pdf), tasks_per_user.median()) == (90_000, 1)
    assert tasks_per_user[0] > 2


def test_biases_are_fitted_without_sorting_ratings(ratings):
    assert "Sort" not in get_physical_plan(biases.rating_biases(ratings, 2))
