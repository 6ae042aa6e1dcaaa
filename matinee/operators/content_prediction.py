"""Content-based rating prediction from a user's own ratings of similar movies.

Each of a user's test movies is compared with every movie in their history, without materializing the
cross join as rows. Repeated ratings are pre-aggregated. Each user's test and history movies are split
into blocks, each pair of blocks forms a cell, and cells are hash-partitioned into tiles to spread skewed
users across tasks. A tile receives each movie's features once and returns three partial sums per test movie.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import (
    PairProducts,
    Vectors,
    expand_ranges,
    find_indices,
)
from matinee.functions.numbers import TOLERANCE, hash_bucket
from matinee.operators.content import CATEGORY_SCORES
from matinee.operators.ratings import USER_MOVIE_KEY, RATING_COLUMNS
from matinee.operators.search import ENTRIES_PER_ROW
from matinee.runtime.scaling import skew_join, group_by_tile, compute_task_count
from matinee.runtime.scratch import materialize

MOVIES_PER_BLOCK = 512
MIN_ROWS_PER_TILE = 5_000
MAX_ROWS_PER_TILE = 50_000
ROWS_PER_CHUNK = 4_096
PAIRS_PER_BATCH = 4_096

SUMS_SCHEMA = "user_id bigint, movie_id bigint, n_history double, weight double, weighted_total double"


def predict_by_content(
    history: DataFrame,
    test: DataFrame,
    features: DataFrame,
    *,
    block_size: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """``user_id, movie_id, rating, n_history, prediction`` for the test rows that can be predicted.

    ``n_history`` counts the user's history rows on other movies with a positive ``movie_similarity``
    to this one, and the prediction is their mean rating, weighted by that similarity.
    """
    features = materialize(features.withColumn("tags", F.map_from_entries("tags")))
    cells, n_tiles = _assign_cells(
        _aggregate_ratings(history, test, features), block_size
    )
    tile_movies = cells.select(
        F.col("tile").alias("tile"), F.col("movie_id").alias("movie_id")
    ).distinct()
    predictions = (
        group_by_tile(cells, n_tiles)
        .cogroup(group_by_tile(skew_join(tile_movies, features, "movie_id"), n_tiles))
        .applyInArrow(_sum_tile, SUMS_SCHEMA)
        .groupBy(USER_MOVIE_KEY)
        .agg(
            F.sum("n_history").cast("bigint").alias("n_history"),
            (F.sum("weighted_total") / F.sum("weight")).alias("prediction"),
        )
    )
    return skew_join(test.select(*RATING_COLUMNS), predictions, USER_MOVIE_KEY)


def _aggregate_ratings(
    history: DataFrame, test: DataFrame, features: DataFrame
) -> DataFrame:
    """Count and sum ratings per split, user and movie with features. ``load`` estimates the feature size in rows."""
    splits = [
        df.select(*RATING_COLUMNS, F.lit(bool(i)).alias("is_test"))
        for i, df in enumerate((history, test))
    ]
    stats = (
        splits[0]
        .union(splits[1])
        .groupBy(*USER_MOVIE_KEY, "is_test")
        .agg(F.count("*"), F.sum("rating"))
    )
    n_entries = sum(F.size(name) for name in (*CATEGORY_SCORES, "tags"))
    loads = features.select(
        "movie_id", F.greatest(n_entries / ENTRIES_PER_ROW, F.lit(1)).alias("load")
    )
    return materialize(
        skew_join(
            stats.toDF(*USER_MOVIE_KEY, "is_test", "n", "total"), loads, "movie_id"
        )
    )


def _assign_cells(stats: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Replicate each row to every ``cell`` it belongs to and assign a ``tile``. Return the rows and tile count."""
    is_test = F.col("is_test")
    block_counts = stats.groupBy("user_id").agg(
        F.ceil(F.count_if(is_test) / block_size).alias("test_blocks"),
        F.ceil(F.count_if(~is_test) / block_size).alias("history_blocks"),
    )
    n_own = F.when(is_test, F.col("test_blocks")).otherwise(F.col("history_blocks"))
    n_other = F.col("test_blocks") + F.col("history_blocks") - n_own
    joined = materialize(
        skew_join(
            stats,
            block_counts.filter("test_blocks > 0 AND history_blocks > 0"),
            "user_id",
        )
    )
    load = joined.agg(F.sum(F.col("load") * n_other)).first()[0] or 0
    n_tiles = compute_task_count(
        stats.sparkSession,
        load,
        least_each=MIN_ROWS_PER_TILE,
        most_each=MAX_ROWS_PER_TILE,
    )

    own_block = hash_bucket(n_own, "movie_id")
    other_block = F.col("other")
    cell = F.when(is_test, own_block * n_other + other_block).otherwise(
        other_block * n_own + own_block
    )
    replicated = joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_other - 1))
    ).withColumn("cell", cell)
    tile = hash_bucket(n_tiles, "user_id", "cell").alias("tile")
    return (
        replicated.select(tile, *USER_MOVIE_KEY, "cell", "is_test", "n", "total"),
        n_tiles,
    )


def _sum_tile(cells: pa.Table, movies: pa.Table) -> pa.Table:
    """Compute a tile's partial sums in chunks of whole cells, as unpacked features use several times more memory."""
    cells = cells.sort_by(
        [(name, "ascending") for name in ("user_id", "cell", "is_test")]
    )
    starts = np.flatnonzero(_cell_start_mask(cells))
    chunk_starts = starts[np.diff(starts // ROWS_PER_CHUNK, prepend=-1) > 0]
    chunks = (cells[start:end] for start, end in pairwise([*chunk_starts, len(cells)]))
    return pa.concat_tables(
        _sum_cells(
            chunk, movies.filter(pc.is_in(movies["movie_id"], chunk["movie_id"]))
        )
        for chunk in chunks
    )


def _sum_cells(cells: pa.Table, movies: pa.Table) -> pa.Table:
    movie_idx = find_indices(cells["movie_id"], movies["movie_id"])
    counts = cells["n"].to_numpy()
    totals = cells["total"].to_numpy()
    categories = [PairProducts(Vectors(movies[name])) for name in CATEGORY_SCORES]
    tags = PairProducts(Vectors(movies["tags"]).normalize())

    sums = np.zeros((3, len(cells)))
    for test_idx, history_idx in _iter_pair_batches(cells):
        a, b = movie_idx[test_idx], movie_idx[history_idx]
        sims = tags.dot(a, b) + sum(category.jaccard(a, b) for category in categories)
        sims[(a == b) | (sims <= TOLERANCE)] = 0
        terms = (
            (sims > 0) * 1.0 * counts[history_idx],
            sims * counts[history_idx],
            sims * totals[history_idx],
        )
        for acc, term in zip(sums, terms):
            np.add.at(acc, test_idx, term)
    sum_columns = dict(zip(("n_history", "weight", "weighted_total"), sums))
    return pa.table(
        {name: cells[name] for name in USER_MOVIE_KEY} | sum_columns
    ).filter(sums[0] > 0)


def _cell_start_mask(cells: pa.Table) -> np.ndarray:
    user_ids = cells["user_id"].to_numpy()
    cell_ids = cells["cell"].to_numpy()
    return np.append(
        True, (user_ids[1:] != user_ids[:-1]) | (cell_ids[1:] != cell_ids[:-1])
    )


def _iter_pair_batches(cells: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (test, history) row indices for all pairs in each cell. A cell's history must come first."""
    is_cell_start = _cell_start_mask(cells)
    is_test = cells["is_test"].to_numpy()
    starts = np.flatnonzero(is_cell_start)
    test_idx = np.flatnonzero(is_test)
    cell_idx = np.cumsum(is_cell_start)[test_idx] - 1
    offsets = starts[cell_idx]
    lengths = np.add.reduceat(~is_test, starts, dtype=np.int64)[cell_idx]
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // PAIRS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(test_idx)), split_points):
        yield np.repeat(test_idx[batch], lengths[batch]), expand_ranges(
            offsets[batch], lengths[batch]
        )
