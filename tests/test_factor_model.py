"""Test ALS training, persistence and recommendations. Top-k results are checked against brute-force scoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from matinee.operators.factors import AlsSettings, FactorModel, TrainingSet
from matinee.plans import factors, onboarding_sql
from matinee.plans.inputs_sql import LABELED_RATINGS_CTE
from matinee.runtime.scratch import run_concurrently
from matinee.sources.store import Store
from tests import odd_tables
from tests.support import make_df, collect_sorted_rows, run_sql, write_tables

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def rated(medium_dir):
    return run_sql(
        f"WITH {LABELED_RATINGS_CTE} SELECT *, rating - user_mean AS centered FROM rated",
        medium_dir,
    ).to_pandas()


@pytest.fixture(scope="module")
def answered(medium_dir):
    return run_sql(onboarding_sql.NEW_USER_RATINGS, medium_dir).to_pandas()


@pytest.fixture(scope="module")
def titles(medium_dir):
    return dict(
        collect_sorted_rows(run_sql("SELECT movie_id, title FROM movies", medium_dir))
    )


@pytest.fixture(scope="module")
def model_dir(spark, medium_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("model"))
    factors.train_als(spark, medium_dir, store_dir=store_dir)
    return store_dir


def compute_score_matrix(spark, store_dir):
    """Return a stored model's predicted mean-centered ratings, with users as rows and movies as columns."""
    model = FactorModel.load(Store(spark, store_dir))
    users = model.users.toPandas()
    movies = model.movies.toPandas()
    scores = to_matrix(users.user_factors) @ to_matrix(movies.movie_factors).T
    return pd.DataFrame(scores, users.user_id, movies.movie_id)


def to_matrix(vectors):
    return np.stack(vectors).astype(float)


def get_pair_indices(scores, pairs):
    return scores.index.get_indexer(pairs.user_id), scores.columns.get_indexer(
        pairs.movie_id
    )


def to_user_movie_pairs(df):
    return set(zip(df.user_id, df.movie_id))


def assert_ranked_lists(df, group_col, expected_ids, k=20):
    """Assert that each expected group has k distinct entries, ranked from 1 by descending score."""
    assert len(to_user_movie_pairs(df)) == len(df)
    assert set(df[group_col]) == set(expected_ids)
    sorted_df = df.sort_values([group_col, "rank"])
    assert (sorted_df["rank"].to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    assert (np.diff(sorted_df.score.to_numpy().reshape(-1, k)) <= 0).all()


def assert_dot_products(df, column):
    products = (to_matrix(df.user_factors) * to_matrix(df.movie_factors)).sum(axis=1)
    np.testing.assert_allclose(df[column], products, atol=1e-6)


def mean_centered_movie_rating(df, ratings):
    return df.movie_id.map(ratings.groupby("movie_id").centered.mean()).mean()


@pytest.mark.parametrize("absurd", [1e30, 1e308])
def test_extreme_ratings_raise_descriptive_error(spark, absurd):
    rows = [
        (user_id, movie_id, absurd if user_id == movie_id else 3.0)
        for user_id in range(6)
        for movie_id in range(4)
    ]
    with pytest.raises(ValueError, match="too far from its user's mean"):
        TrainingSet(make_df(spark, "ratings", rows)).fit()


def test_rejects_stored_model_with_mismatched_settings(spark, medium_dir, model_dir):
    with pytest.raises(
        ValueError, match="was trained with .*rank=12.* not with .*rank=3"
    ):
        factors.top_predictions(
            spark, medium_dir, settings=FAST_ALS_SETTINGS, store_dir=model_dir
        )


@pytest.mark.parametrize(
    "values",
    [{"rank": 0}, {"iterations": 0}, {"penalty": 0.0}, {"penalty": float("nan")}],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError, match="at least 1"):
        AlsSettings(**values)


def test_stored_model_covers_all_ids_and_fits_training_data(spark, model_dir, rated):
    model = FactorModel.load(Store(spark, model_dir))
    counts = [
        (side, *count)
        for side in ("movie", "user")
        for count in rated[f"{side}_id"].value_counts().items()
    ]
    assert set(
        collect_sorted_rows(model.all_vectors(), "side", "id", "n_ratings")
    ) == set(counts)

    scores = compute_score_matrix(spark, model_dir)
    mse = (
        (scores.to_numpy()[get_pair_indices(scores, rated)] - rated.centered) ** 2
    ).mean()
    assert mse < 0.15 * (rated.centered**2).mean()
    assert Store(spark, model_dir).read("training_fit").first().mse == pytest.approx(
        mse
    )


def test_new_user_recommendations_after_retraining(
    spark, medium_dir, rated, answered, titles
):
    recs = factors.recommend_als(spark, medium_dir).toPandas()
    assert_ranked_lists(recs, "user_id", answered.user_id)
    assert_dot_products(recs, "score")
    assert recs.title.tolist() == [titles[movie_id] for movie_id in recs.movie_id]
    pooled_means = pd.concat([rated, answered]).groupby("user_id").rating.mean()
    np.testing.assert_allclose(recs.user_mean, pooled_means[recs.user_id])
    assert mean_centered_movie_rating(recs, rated) > 0.15

    recommended_movies = recs.drop_duplicates("movie_id")
    for _, user_recs in recs.groupby("user_id"):
        other_movie_factors = to_matrix(
            recommended_movies[
                ~recommended_movies.movie_id.isin(user_recs.movie_id)
            ].movie_factors
        )
        assert (
            other_movie_factors @ user_recs.user_factors.iloc[0]
        ).max() <= user_recs.score.min() + 1e-6


def test_fold_in_solves_new_user_factors_and_preserves_other_factors(
    spark, medium_dir, answered, tmp_path
):
    predictions = factors.fold_in_new_users(
        spark, medium_dir, store_dir=str(tmp_path)
    ).toPandas()
    base_model, updated_model = (
        FactorModel.load(Store(spark, tmp_path, version=version)) for version in (1, 2)
    )
    assert to_user_movie_pairs(predictions) == to_user_movie_pairs(
        answered[answered.movie_id.isin(base_model.movies.toPandas().movie_id)]
    )
    assert_dot_products(predictions, "prediction")
    for _, user_rows in predictions.groupby("user_id"):
        movie_factors = to_matrix(user_rows.movie_factors)
        expected_factors = np.linalg.solve(
            movie_factors.T @ movie_factors + 0.01 * len(user_rows) * np.eye(12),
            movie_factors.T @ user_rows.centered,
        )
        np.testing.assert_allclose(
            user_rows.user_factors.iloc[0], expected_factors, atol=1e-5
        )
    assert ((predictions.centered - predictions.prediction) ** 2).sum() < 0.5 * (
        predictions.centered**2
    ).sum()

    assert collect_sorted_rows(updated_model.movies) == collect_sorted_rows(
        base_model.movies
    )
    is_new = F.col("user_id").isin(predictions.user_id.unique().tolist())
    assert collect_sorted_rows(
        updated_model.users.where(~is_new)
    ) == collect_sorted_rows(base_model.users.where(~is_new))
    assert updated_model.users.where(is_new).count() == predictions.user_id.nunique()


def test_new_user_recommendations_from_stored_model(
    spark, medium_dir, model_dir, rated, answered, titles
):
    recs = factors.top_predictions(spark, medium_dir, store_dir=model_dir).toPandas()
    assert_ranked_lists(
        recs, "user_id", answered[answered.movie_id.isin(rated.movie_id)].user_id
    )
    assert Store(spark, model_dir).version == 1

    movie_factors = (
        Store(spark, model_dir)
        .read("movie_vectors")
        .toPandas()
        .set_index("movie_id")
        .movie_factors
    )
    catalog_factors = movie_factors[movie_factors.index.isin(titles)]
    for user_id, user_recs in recs.sort_values("rank").groupby("user_id"):
        user_ratings = answered[answered.user_id == user_id]
        matched_ratings = user_ratings[user_ratings.movie_id.isin(movie_factors.index)]
        rated_factors = to_matrix(movie_factors[matched_ratings.movie_id])
        centered = matched_ratings.rating - user_ratings.rating.mean()
        user_factors = np.linalg.solve(
            rated_factors.T @ rated_factors + 0.01 * len(matched_ratings) * np.eye(12),
            rated_factors.T @ centered,
        )
        scores = pd.Series(
            to_matrix(catalog_factors) @ user_factors, catalog_factors.index
        )
        np.testing.assert_allclose(
            user_recs.score, scores[user_recs.movie_id], atol=1e-4
        )
        np.testing.assert_allclose(user_recs.score, scores.nlargest(20), atol=1e-4)


def test_audiences_are_top_scoring_users_who_have_not_rated_the_movie(
    spark, medium_dir, model_dir, rated
):
    audiences = factors.movie_audiences(
        spark, medium_dir, store_dir=model_dir
    ).toPandas()
    popular_movie_ids = (
        rated.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:200]
    )
    assert_ranked_lists(audiences, "movie_id", popular_movie_ids)
    assert_dot_products(audiences, "score")
    scores = compute_score_matrix(spark, model_dir)
    unrated_scores = scores.to_numpy().copy()
    unrated_scores[get_pair_indices(scores, rated)] = -np.inf
    user_indices, movie_indices = get_pair_indices(scores, audiences)
    assert (
        unrated_scores[user_indices, movie_indices]
        >= np.sort(unrated_scores, axis=0)[-20, movie_indices] - 1e-6
    ).all()


def test_similar_movies_approximate_exact_cosine_neighbors(
    spark, medium_dir, model_dir, rated
):
    movies = (
        factors.similar_movies_by_factors(spark, medium_dir, store_dir=model_dir)
        .toPandas()
        .set_index("movie_id")
    )
    assert movies.n_ratings.to_dict() == rated.movie_id.value_counts().to_dict()
    norms = np.linalg.norm(to_matrix(movies.factors), axis=1)
    assert set(movies[norms < 1e-6].similar_ids.map(len)) == {0}
    nonzero_movies = movies[norms >= 1e-6]
    unit_vectors = to_matrix(nonzero_movies.factors) / norms[norms >= 1e-6, None]
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    neighbor_indices = np.stack(
        [nonzero_movies.index.get_indexer(ids) for ids in nonzero_movies.similar_ids]
    )
    np.testing.assert_allclose(
        to_matrix(nonzero_movies.similarities),
        np.take_along_axis(cosines, neighbor_indices, axis=1),
        atol=1e-6,
    )
    assert (np.diff(to_matrix(nonzero_movies.similarities)) <= 0).all()
    assert (
        to_matrix(nonzero_movies.similarities) >= np.sort(cosines)[:, [-10]] - 1e-6
    ).mean() >= 0.93


def test_recommends_unrated_movies_to_every_user_with_imported_ratings(
    spark, medium_dir, rated
):
    recs = factors.recommend_from_lists(spark, medium_dir).toPandas()
    expected_users = run_sql(
        "SELECT user_id FROM external_ratings UNION SELECT user_id FROM title_ratings",
        medium_dir,
    )
    assert_ranked_lists(recs, "user_id", expected_users["user_id"].to_pylist())
    union_sql = f"({onboarding_sql.RATINGS_BY_IMDB_ID}) UNION ALL BY NAME ({onboarding_sql.RATINGS_BY_TITLE})"
    matched_sql = f"SELECT DISTINCT user_id, movie_id FROM ({union_sql}) WHERE movie_id IS NOT NULL"
    imported = run_sql(matched_sql, medium_dir).to_pandas()
    assert not to_user_movie_pairs(recs) & (
        to_user_movie_pairs(rated) | to_user_movie_pairs(imported)
    )
    assert (
        recs.n_imported == recs.user_id.map(imported.user_id.value_counts()).fillna(0)
    ).all()
    assert recs.personalized.mean() > 0.8
    assert mean_centered_movie_rating(recs, rated) > 0.15


def test_list_and_hybrid_recommenders_favor_highly_rated_held_out_movies(
    spark, medium_dir, rated, tmp_path
):
    """Treat active users as new users: onboard with half of their ratings and evaluate on the held-out half."""
    deduped = rated.drop_duplicates(["user_id", "movie_id"])
    active_user_ratings = deduped[
        deduped.user_id.isin(deduped.user_id.value_counts().index[5:155])
    ]
    onboarding_ratings = active_user_ratings.iloc[0::2]
    held_out = active_user_ratings.iloc[1::2]
    columns = ["user_id", "movie_id", "rating"]
    imdb_ids = dict(
        collect_sorted_rows(run_sql("SELECT movie_id, imdb_id FROM links", medium_dir))
    )
    data_dir = write_tables(
        tmp_path,
        ratings=rated[~rated.user_id.isin(active_user_ratings.user_id)][
            columns
        ].itertuples(index=False),
        answers=onboarding_ratings[columns].itertuples(),
        external_ratings=[
            (user_id, imdb_ids.get(movie_id), rating)
            for _, user_id, movie_id, rating in onboarding_ratings[columns].itertuples()
        ],
    )
    for table_name in ("movies", "links", "crew", "genome_scores"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{medium_dir}/{table_name}.parquet"
        )

    jobs = [factors.recommend_from_lists, factors.recommend_hybrid]
    for recs in run_concurrently(
        spark, lambda job: job(spark, data_dir).toPandas(), jobs
    ):
        hits = held_out.merge(recs, on=["user_id", "movie_id"])
        assert len(hits) >= 50
        assert hits.centered.mean() > held_out.centered.mean() + 0.3


def test_recommends_from_title_ratings_without_external_ratings(spark, tmp_path):
    tables = {
        table_name: odd_tables.TABLES[table_name]
        for table_name in ("ratings", "movies", "title_ratings")
    }
    recs = factors.recommend_from_lists(
        spark, write_tables(tmp_path, **tables), settings=FAST_ALS_SETTINGS
    )
    assert set(collect_sorted_rows(recs, "user_id")) == {
        row[:1] for row in tables["title_ratings"]
    }


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (factors.train_als, 11 + 10),
        (factors.fold_in_new_users, 17),
        (factors.top_predictions, 5 * 9),
        (factors.recommend_als, 5 * 11),
        (factors.recommend_all_users, 11 * 9 - 29),
        (factors.recommend_hybrid, 6 * 11 - 17),
        (factors.recommend_from_lists, 7 * 9 - (5 + 2 + 3 + 1)),
        (factors.movie_audiences, 11 * 10 - 30),
        (factors.similar_movies_by_factors, 10),
    ],
)
def test_jobs_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, job, n_rows):
    results = run_concurrently(
        spark,
        lambda data_dir: job(spark, data_dir, settings=FAST_ALS_SETTINGS).collect(),
        [odd_dir, empty_dir],
    )
    assert [len(rows) for rows in results] == [n_rows, 0]
