"""Tests that large training runs write each vector once per destination block group and match shuffle-based training."""

import numpy as np
import pyarrow as pa

from matinee.operators import factors
from matinee.operators.factors import AlsSettings, TrainingSet
from matinee.runtime import posts
from matinee.runtime.scratch import scratch_scope
from tests.support import collect_sorted_rows


def test_rows_shared_by_many_tiles_are_written_once():
    matrix = np.random.default_rng(2).normal(size=(5_000, 12)).astype(np.float32)
    requests = [(tile, np.arange(tile % 2, len(matrix), 2), {}) for tile in range(40)]
    assert posts.posted(0, matrix, requests).nbytes < 1.2 * matrix.nbytes


def test_tiles_receive_requested_rows_across_multiple_groups_and_messages(spark):
    n_tiles = posts.TILES_PER_GROUP + 2
    matrix = np.arange(5.0 * posts.ROWS_PER_MESSAGE).reshape(-1, 2)
    indices_by_tile = {
        0: np.arange(0, len(matrix), 3),
        5: np.arange(0),
        6: np.arange(1, len(matrix), 2),
        n_tiles - 1: np.array([7]),
    }
    messages = posts.posted(
        3,
        matrix,
        [
            (tile, indices, {"own": np.array([tile])})
            for tile, indices in indices_by_tile.items()
        ],
    )
    tiles_df = spark.range(n_tiles).selectExpr(
        "int(id) tile", "0 source", "'unused' name", "X'00' data"
    )

    def check_tile(tile, _, received):
        matches = [
            np.array_equal(arrays["rows"], matrix[indices_by_tile[tile]].ravel())
            and list(arrays["own"]) == [tile]
            for arrays in received
        ]
        return pa.table(
            {"tile": [tile], "right": [matches == [True] * (tile in indices_by_tile)]}
        )

    with scratch_scope():
        reversed_df = spark.createDataFrame(messages[::-1], posts.MESSAGE_SCHEMA)
        actual_df = posts.map_tile_messages(
            posts.build_tile_groups(tiles_df, n_tiles),
            reversed_df,
            check_tile,
            "tile bigint, right boolean",
        )
        assert sorted(collect_sorted_rows(actual_df)) == [
            (tile, True) for tile in range(n_tiles)
        ]


def test_file_exchange_matches_shuffle_model_and_cleans_up_files(
    spark, scratch_dir, monkeypatch
):
    ratings_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -7L, hash(id) % 2000) user_id",
        "if(id % 4 = 0, 5L, hash(id, 1) % 900) movie_id",
        "pmod(hash(id, 2), 10) / 2 rating",
    )

    def train_vectors():
        with scratch_scope():
            model = TrainingSet(ratings_df, most_per_id=4_000).fit(
                AlsSettings(rank=3, iterations=3)
            )
            assert not list(scratch_dir.glob("*/rows/audience=*"))
            return collect_sorted_rows(model.all_vectors())

    shuffle_baseline = train_vectors()
    monkeypatch.setattr(factors, "FEWEST_RATINGS_FOR_POSTS", 0)
    assert train_vectors() == shuffle_baseline
