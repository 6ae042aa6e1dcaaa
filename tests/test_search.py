"""Tests for exact and approximate search against a brute-force NumPy reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from matinee.functions.matrices import top_k_columns, matrix_to_list_array
from matinee.operators import search
from matinee.operators.search import ScoreTerm
from matinee.plans import neighbors
from matinee.plans.neighbors_sql import USER_GENRE_COUNTS
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

TIED_SCORES = st.sampled_from([-np.inf, -1, 0, 1e-12, 2])


def make_vector_df(spark, id_col, matrix):
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(matrix)), "v": matrix_to_list_array(matrix)})
    )


def brute_force_top_k(scores, k):
    """Return the top k (query, rank, item, score) rows for each query by sorting all of its scores."""
    return [
        (query, rank, int(item), float(row[item]))
        for query, row in enumerate(scores)
        for rank, item in enumerate(np.argsort(-row.round(9), kind="stable")[:k], 1)
        if row[item] > -np.inf
    ]


def assert_near_neighbors(actual, vectors, k):
    """Assert each nonzero vector has k distinct neighbors with exact cosines, nearly all as good as the k-th best."""
    vectors = vectors[vectors.abs().sum(axis=1) > 0]
    unit_vectors = vectors.to_numpy(float) / np.linalg.norm(
        vectors.to_numpy(float), axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    k = min(k, len(unit_vectors) - 1)
    ids, ranks, neighbor_ids, similarities = (
        np.array(column).reshape(-1, k)
        for column in zip(*sorted(collect_sorted_rows(actual)))
    )
    assert (ids == vectors.index.to_numpy()[:, None]).all()
    assert (ranks == np.arange(1, k + 1)).all()
    assert all(len(set(row)) == k for row in neighbor_ids)
    assert (np.diff(similarities) <= 0).all()
    neighbor_indices = vectors.index.get_indexer(neighbor_ids.ravel()).reshape(
        neighbor_ids.shape
    )
    np.testing.assert_allclose(
        similarities, np.take_along_axis(cosines, neighbor_indices, axis=1), atol=1e-8
    )
    assert (similarities >= np.sort(cosines)[:, [-k]] - 0.01).mean() >= 0.95


@given(
    arrays(
        float, st.tuples(st.integers(1, 4), st.integers(1, 90)), elements=TIED_SCORES
    ),
    st.integers(1, 12),
)
def test_top_k_columns_matches_stable_sort(scores, k):
    expected = np.sort(np.argsort(-scores.round(9), kind="stable")[:, :k])
    assert top_k_columns(scores, k).tolist() == expected.tolist()


@pytest.mark.parametrize(
    "exceeded",
    [None, "MAX_BROADCAST_QUERIES", "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"],
)
def test_broadcast_and_shuffled_tiles_handle_ties_bonuses_and_exclusions(
    spark, monkeypatch, exceeded
):
    if exceeded:
        monkeypatch.setattr(search, exceeded, 20)
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 9)
    monkeypatch.setattr(search, "ITEMS_PER_TILE", 50)
    monkeypatch.setattr(search, "SCORES_PER_SLAB", 120)
    rng = np.random.default_rng(1)
    queries = rng.integers(-1, 2, (30, 3)).astype(float)
    items = rng.integers(-2, 3, (200, 3)).astype(float)
    bonuses = rng.choice([0.0, 0.0, 0.0, 1.5, -np.inf], (30, 200))
    bonuses[0, 2:] = -np.inf
    bonus_rows = [
        (int(query), int(item), float(bonuses[query, item]))
        for query, item in zip(*np.nonzero(bonuses))
    ]
    bonus_rows += [(1, 999, 9.0), (999, 1, 9.0)]

    actual_df = search.find_top_k_matches(
        make_vector_df(spark, "query_id", queries),
        make_vector_df(spark, "item_id", items),
        [ScoreTerm("v", "dot", weight=2.0)],
        5,
        bonuses=spark.createDataFrame(
            bonus_rows, "query_id long, item_id long, bonus double"
        ),
    )
    assert_rows(
        actual_df.select("query_id", "rank", "item_id", "score"),
        brute_force_top_k(2 * queries @ items.T + bonuses, 5),
    )
    assert ("FlatMapCoGroupsInArrow" in get_physical_plan(actual_df)) == bool(exceeded)


def test_sets_and_maps_with_common_and_rare_keys(spark):
    rng = np.random.default_rng(2)
    has_key = rng.random((300, 400)) < np.where(np.arange(400) < 3, 0.3, 0.005)
    weights = has_key * rng.normal(size=has_key.shape)
    rows = [
        (
            item_id,
            [f"k{key}" for key in keys],
            {key: float(weights[item_id, key]) for key in keys},
        )
        for item_id, keys in enumerate(np.flatnonzero(row).tolist() for row in has_key)
    ]
    items_df = spark.createDataFrame(
        rows, "item_id bigint, members array<string>, weights map<bigint, double>"
    )
    intersections = has_key.astype(float) @ has_key.T
    sizes = has_key.sum(axis=1)
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )
    expected = (
        intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
        + unit_vectors @ unit_vectors.T
    )

    terms = [ScoreTerm("members", "jaccard"), ScoreTerm("weights", "cosine")]
    actual_df = search.find_top_k_matches(
        items_df.withColumnRenamed("item_id", "query_id"), items_df, terms, 6
    )
    assert_rows(
        actual_df.select("query_id", "rank", "item_id", "score"),
        brute_force_top_k(expected, 6),
    )
