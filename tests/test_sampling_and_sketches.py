"""Tests that sampling is unbiased and deterministic, and that sketches stay within their error bounds."""

from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.operators import onboarding, sketches
from matinee.plans import ratings as rating_jobs
from matinee.plans import ratings_sql
from matinee.plans.inputs import Inputs
from matinee.plans.inputs_sql import GENRES_CTE, VALID_RATINGS_CTE
from matinee.plans.onboarding import questionnaire
from tests.support import assert_rows, collect_sorted_rows, run_sql, settings


def test_split_preserves_rows_and_assigns_about_90_percent_to_train(spark, medium_dir):
    split = rating_jobs.train_test_split(spark, medium_dir).toArrow()
    valid_ratings = run_sql(
        f"WITH {VALID_RATINGS_CTE} SELECT user_id, movie_id, rating FROM usable",
        medium_dir,
    )
    assert_rows(split.drop_columns("is_train"), collect_sorted_rows(valid_ratings))
    assert abs(np.mean(split["is_train"]) - 0.9) < 1 / sqrt(len(split))


def test_questionnaires_are_sampled_independently_from_pool(spark, medium_dir):
    questions = questionnaire(spark, medium_dir).toPandas()
    pool = dict(
        collect_sorted_rows(
            run_sql(ratings_sql.MOST_RATED, medium_dir), "movie_id", "title"
        )
    )
    assert questions.title.tolist() == [
        pool[movie_id] for movie_id in questions.movie_id
    ]
    assert questions.user_id.nunique() == len(
        run_sql("SELECT DISTINCT user_id FROM answers", medium_dir)
    )
    for _, user_questions in questions.groupby("user_id"):
        assert sorted(user_questions.question_no) == list(range(1, 41))
        assert user_questions.movie_id.is_unique
    assert questions.movie_id.nunique() >= 195
    assert questions.movie_id.value_counts().max() < 0.5 * questions.user_id.nunique()


def test_small_pool_is_fully_sampled_in_deterministic_order(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    questions = collect_sorted_rows(
        onboarding.sample_questionnaires(inputs["answers"], inputs.ratings)
    )
    assert len(questions) == 6 * 10
    assert questions == collect_sorted_rows(
        onboarding.sample_questionnaires(
            inputs["answers"].repartition(3), inputs.ratings.repartition(4)
        )
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id = (
        F.when(F.col("id") % 8 == 0, -1)
        .when(F.col("id") % 16 == 1, -2)
        .otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (actual,) = sketches.find_heavy_hitter_movies(
            spark.range(0, 80_000, 1, 3).select(movie_id.alias("movie_id")), 0.1
        ).collect()
    assert (actual.movie_id, actual.n_total) == (-1, 80_000)
    assert actual.estimate == pytest.approx(10_000, abs=800)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
class TestSketches:
    @pytest.mark.parametrize("share", [0.001, 0.05])
    def test_heavy_hitter_movies(self, spark, request, tables, share):
        input_dir = request.getfixturevalue(tables)
        counts = dict(
            collect_sorted_rows(run_sql(ratings_sql.RATING_COUNTS, input_dir))
        )
        total = sum(counts.values())
        estimates = collect_sorted_rows(
            rating_jobs.approx_most_rated(spark, input_dir, share=share)
        )
        assert {movie for movie, n in counts.items() if n >= share * total} <= {
            movie for movie, _, _ in estimates
        }
        for movie, estimate, n_total in estimates:
            assert n_total == total
            assert counts[movie] >= 0.8 * share * total
            assert abs(estimate - counts[movie]) <= 0.1 * share * total

    def test_genre_audiences(self, spark, request, tables):
        input_dir = request.getfixturevalue(tables)
        reference_sql = f"""WITH {VALID_RATINGS_CTE}, {GENRES_CTE}
            SELECT genre, coalesce(year::VARCHAR, 'all') AS period, count(*) AS n, count(DISTINCT user_id) AS n_users
            FROM (SELECT *, year(rated_at) AS year FROM usable WHERE rated_at IS NOT NULL)
            JOIN distinct_genre_rows USING (movie_id) GROUP BY genre, ROLLUP (year)"""
        estimates = collect_sorted_rows(
            rating_jobs.approx_genre_audience(spark, input_dir)
        )
        for approx, exact in zip(
            estimates,
            collect_sorted_rows(run_sql(reference_sql, input_dir)),
            strict=True,
        ):
            assert approx[:3] == exact[:3]
            assert approx[3] == pytest.approx(exact[3], rel=0.03)

    def test_activity_quantiles(self, spark, request, tables):
        input_dir = request.getfixturevalue(tables)
        valid_ratings = run_sql(
            f"WITH {VALID_RATINGS_CTE} FROM usable", input_dir
        ).to_pandas()
        quantiles = collect_sorted_rows(
            rating_jobs.approx_activity_quantiles(spark, input_dir)
        )
        assert len(quantiles) == (12 if len(valid_ratings) else 0)
        for entity, percentile, n_ids, n_ratings in quantiles:
            counts = valid_ratings[f"{entity}_id"].value_counts()
            assert n_ids == len(counts)
            assert n_ratings in counts.values
            assert (
                (counts < n_ratings).sum() - 1
                <= n_ids * percentile / 100
                <= (counts <= n_ratings).sum() + 1
            )
