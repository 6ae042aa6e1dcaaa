"""Test models trained on genres and tags for held-out accuracy and target leakage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.operators import regression
from matinee.plans import neighbors
from matinee.plans.catalog_sql import MOVIE_GENRES
from matinee.plans.inputs_sql import LABELED_RATINGS_CTE
from matinee.plans.neighbors_sql import USER_GENRE_COUNTS
from matinee.sources.store import Store
from tests.support import assert_rows, run_sql, write_tables

LABELS = f"""WITH {LABELED_RATINGS_CTE}
    SELECT movie_id, count(rating) AS n_ratings, if(n_ratings >= 10, avg(rating - user_mean), NULL) AS label
    FROM movies SEMI JOIN genome_scores USING (movie_id) LEFT JOIN rated USING (movie_id) GROUP BY movie_id"""


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a dataset with 400 genres and 2,000 tags, where only the 400 rarest tags predict genre and rating."""
    rng = np.random.default_rng(8)
    data_dir = tmp_path_factory.mktemp("wide")
    genres = np.arange(2_000) % 400
    noise = rng.random((2_000, 1_600)) * (rng.random((2_000, 1_600)) < 0.05)
    relevances = np.hstack([noise, np.eye(400)[genres]])
    movie_ids, tag_ids = np.nonzero(relevances)
    scores = pa.table(
        {
            "movie_id": movie_ids,
            "tag_id": tag_ids,
            "relevance": relevances[movie_ids, tag_ids],
        }
    )
    pq.write_table(scores, data_dir / "genome_scores.parquet")
    ratings = [
        (user_id, movie_id, 2.0 + 2 * (movie_id % 2))
        for user_id in range(10)
        for movie_id in range(2_000)
    ]
    catalog = [(movie_id, "", f"g{genre}") for movie_id, genre in enumerate(genres)]
    return write_tables(data_dir, movies=catalog, ratings=ratings)


@pytest.fixture(scope="module")
def niche_dir(tmp_path_factory):
    """Write a dataset with 400 genres, where the 12 rarest determine user preferences."""
    rng = np.random.default_rng(9)
    likes = [
        (user_id, movie_id)
        for user_id in range(240)
        for movie_id in [*[user_id % 12] * 40, *12 + rng.choice(388, 80, False)]
    ]
    movies = [(movie_id, "", f"g{movie_id}") for movie_id in range(400)]
    return write_tables(
        tmp_path_factory.mktemp("niche"),
        movies=movies,
        ratings=[(*like, 4.0) for like in likes],
    )


def cross_predict(spark, features, targets):
    rows = [
        (
            row_id,
            {f"x{i}": value for i, value in enumerate(values)},
            {} if np.isnan(target) else {"y": target},
        )
        for row_id, (values, target) in enumerate(
            zip(features.tolist(), targets.tolist())
        )
    ]
    df = spark.createDataFrame(
        rows, "id long, features map<string, double>, targets map<string, double>"
    )
    return [
        row.estimate
        for row in regression.predict_out_of_fold(df, "id").orderBy("id").collect()
    ]


def test_out_of_fold_predictions_fit_linear_target_without_leakage(spark, monkeypatch):
    monkeypatch.setattr(regression, "ROWS_PER_SHARD", 70)
    features = np.random.default_rng(7).normal(size=(200, 4))
    y_true = features @ [2.0, -1.0, 0.0, 0.5] + 3
    targets = np.where(np.arange(200) < 180, y_true, np.nan)
    baseline_preds = cross_predict(spark, features, targets)
    np.testing.assert_allclose(baseline_preds, y_true, atol=0.01)

    targets[0] += 1_000
    perturbed_preds = cross_predict(spark, features, targets)
    assert perturbed_preds[0] == pytest.approx(baseline_preds[0], abs=1e-9)
    assert perturbed_preds[199] != pytest.approx(baseline_preds[199], abs=0.1)


def test_single_labeled_row_gets_null_prediction(spark):
    assert cross_predict(spark, np.array([[1.0], [2.0]]), np.array([4.0, np.nan])) == [
        None,
        4.0,
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "niche_dir", "odd_dir"])
def test_users_are_assigned_to_nearest_centroid(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    counts = run_sql(USER_GENRE_COUNTS, data_dir).to_pandas()
    preferences = counts.pivot(
        index="user_id", columns="genre", values="n_liked"
    ).fillna(0)
    preferences /= np.linalg.norm(preferences, axis=1, keepdims=True)
    result_df = neighbors.taste_clusters(spark, data_dir, store_dir=str(tmp_path))
    assignments = result_df.toPandas().set_index("user_id").sort_index()
    assert assignments.index.equals(preferences.index)

    centroids = preferences.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        preferences.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(preferences)), centroids.index.get_indexer(assignments.cluster)
    ]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-6)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() > 0.98
    assert (
        assignments.cluster.groupby(preferences.round(9).apply(tuple, axis=1)).nunique()
        == 1
    ).all()
    if tables != "odd_dir":
        assert centroids.index.tolist() == list(range(12))
        assert (assigned_distances**2).sum() < 0.5 * (
            (preferences - preferences.mean()) ** 2
        ).sum().sum()

    for cluster_row in Store(spark, tmp_path).read("taste_clusters").collect():
        assert cluster_row.n_users == (assignments.cluster == cluster_row.cluster).sum()
        centroid = pd.Series(cluster_row.center).reindex(
            centroids.columns, fill_value=0
        )
        np.testing.assert_allclose(
            centroid, centroids.loc[cluster_row.cluster], atol=1e-9
        )


def test_empty_input_produces_no_clusters(spark, empty_dir):
    assert_rows(neighbors.taste_clusters(spark, empty_dir), [])
