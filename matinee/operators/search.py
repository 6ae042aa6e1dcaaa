"""Exact top-k similarity search between queries and items.

Each task scores one tile (a block of queries against a block of items) with matrix products and emits
only the tile's top k per query, so the full cross join is never materialized. A small query side is
broadcast to avoid shuffling the items. Otherwise both sides are partitioned into blocks of bounded
size, and a shuffle pairs each query block with each item block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import (
    Vectors,
    top_k_columns,
    expand_ranges,
    find_indices,
)
from matinee.functions.numbers import SCORE_DECIMALS, hash_bucket, round_score
from matinee.runtime.posts import TILES_PER_GROUP
from matinee.runtime.scaling import group_by_tile, compute_task_count, top_per_group
from matinee.runtime.scratch import materialize

# The query side is broadcast only if it is within all three limits. Its row count includes queries and bonuses.
MAX_BROADCAST_QUERIES = 1_200
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 << 20

# A row with more vector entries than this counts as multiple rows, which bounds a tile's size in bytes.
ENTRIES_PER_ROW = 128
QUERIES_PER_TILE = 8_192
ITEMS_PER_TILE = 32_768
MIN_ROWS_PER_TILE = 500

# Bytes of streamed items that a task buffers, and bytes that it unpacks and scores at a time.
STREAMED_BYTES = 48 << 20
SCORED_BYTES = 16 << 20

# Number of scores a task holds in memory at a time.
SCORES_PER_SLAB = 1 << 20

# Keys present in at least this fraction of a tile's items use dense matrix multiplication.
DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class ScoreTerm:
    """One component of a score: a similarity measure between the query and item vectors in ``column``.

    A vector is an array of floats, a map of weights or a set of strings. A zero denominator scores 0.
    """

    column: str
    measure: Literal["dot", "cosine", "jaccard"]
    weight: float = 1.0

    @property
    def output(self) -> str:
        return f"{self.column}_score"


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    terms: Sequence[ScoreTerm],
    k: int,
    *,
    bonuses: DataFrame | None = None,
) -> DataFrame:
    """Return the top k ``item_id`` per ``query_id`` with ``rank``, ``score`` and each term's unweighted value.

    The score is the weighted sum of the terms, plus the ``bonus`` of any pair listed in ``bonuses``.
    Scores equal to 9 decimals are ties, broken by ascending item id. The inputs may be scanned for
    their size before the search, so materialize them if they are expensive to compute.
    """
    return rank_matches(score_matches(queries, items, terms, k, bonuses=bonuses), k)


def score_matches(
    queries: DataFrame,
    items: DataFrame,
    terms: Sequence[ScoreTerm],
    k: int | None = None,
    *,
    bonuses: DataFrame | None = None,
) -> DataFrame:
    """Return unranked scores for each tile's top k items per query, or for all its items if k is None."""
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    n_queries = queries.agg(load(terms)).first()[0]
    if n_queries <= MAX_BROADCAST_QUERIES:
        query_side = (
            _build_query_side(queries, bonuses, terms)
            .limit(MAX_BROADCAST_ROWS + 1)
            .toArrow()
        )
        if (
            query_side.num_rows <= MAX_BROADCAST_ROWS
            and query_side.nbytes <= MAX_BROADCAST_BYTES
        ):
            return _score_broadcast_queries(
                query_side, items, terms, k, _scores_schema(queries, terms)
            )

    n_items = items.agg(load(terms)).first()[0]
    query_blocks = max(1, ceil(n_queries / QUERIES_PER_TILE))
    item_blocks = max(1, ceil(n_items / ITEMS_PER_TILE))
    # To use idle cores, split the larger side into more blocks, so only the smaller side is replicated further.
    if query_blocks * item_blocks < spark.sparkContext.defaultParallelism:
        if n_queries > n_items:
            query_blocks = compute_task_count(
                spark,
                n_queries,
                least_each=MIN_ROWS_PER_TILE,
                most_each=QUERIES_PER_TILE,
            )
        else:
            item_blocks = compute_task_count(
                spark, n_items, least_each=MIN_ROWS_PER_TILE, most_each=ITEMS_PER_TILE
            )
    block = hash_bucket(query_blocks, "query_id")
    return score_blocks(
        queries.withColumn("block", block),
        items.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        ),
        None if bonuses is None else bonuses.withColumn("block", block),
        terms,
        k,
        query_blocks=query_blocks,
        item_blocks=item_blocks,
    )


def score_blocks(
    queries: DataFrame,
    items: DataFrame,
    bonuses: DataFrame | None,
    terms: Sequence[ScoreTerm],
    k: int | None,
    *,
    query_blocks: int,
    item_blocks: int,
) -> DataFrame:
    """Score queries against the items with the same ``block``, using ``item_blocks`` tiles per block."""
    first_tile = F.col("block") * item_blocks
    item_tile = first_tile + hash_bucket(item_blocks, "item_id")
    query_side = _build_query_side(
        queries.withColumn(
            "tile", F.explode(F.sequence(first_tile, first_tile + (item_blocks - 1)))
        ),
        None if bonuses is None else bonuses.withColumn("tile", item_tile),
        terms,
        "tile",
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    item_side = items.select(
        item_tile.alias("tile"),
        "item_id",
        *[F.col(term.column).alias(term.column) for term in terms],
    )

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        return _score_tile(tile_queries, tile_items, terms, k)

    tiles = group_by_tile(query_side, query_blocks * item_blocks).cogroup(
        group_by_tile(item_side, query_blocks * item_blocks)
    )
    return tiles.applyInArrow(score_tile, _scores_schema(queries, terms))


def score_shortlists(
    queries: DataFrame,
    items: DataFrame,
    bonuses: DataFrame | None,
    term: ScoreTerm,
    k: int,
    *,
    n_blocks: int,
    n_lanes: int,
) -> DataFrame:
    """Score each query against the items whose bitmask for its ``block`` overlaps its ``cells`` bitmask.

    Each item appears once per ``audience`` (a group of blocks) with ``listings``, a map from block to bitmask,
    and is not replicated further. ``items`` should be partitioned by audience and is scanned in ``n_lanes``
    partitions. Each task holds one block's queries in memory, streams one item partition and keeps the top k
    per query.
    """
    query_side, schema = _build_query_side(
        queries, bonuses, [term], "block", "cells"
    ), _scores_schema(queries, [term])
    query_side = query_side.withColumn(
        "audience", F.expr(f"int(block DIV {TILES_PER_GROUP})")
    )
    group_starts = range(0, n_blocks, TILES_PER_GROUP)
    if len(group_starts) > 1:
        query_side = materialize(query_side, "audience")

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for table in _coalesce_batches(batches):
            block = table["block"][:1].to_pylist()
            yield pa.record_batch(
                {
                    "block": block,
                    "queries": [_serialize_table(table.drop_columns("block"))],
                }
            )
        if block:
            yield pa.record_batch({"block": block, "queries": pa.nulls(1, pa.binary())})

    def score_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _top_k_per_cell(_coalesce_batches(batches), term, k):
            yield from matches.to_batches()

    def score_group(group_id: int, first_block: int) -> DataFrame:
        # The join runs one task per block and item partition. A partition's first item joins to the block's
        # serialized queries, and every candidate item joins to the null sentinel row that follows them.
        in_group = F.col("audience") == group_id
        partitioned = query_side.filter(in_group).repartitionById(
            min(TILES_PER_GROUP, n_blocks - first_block), "block"
        )
        blocks = partitioned.drop("audience").mapInArrow(
            serialize_block, "block bigint, queries binary"
        )
        item_side = (
            items.filter(in_group)
            .coalesce(n_lanes)
            .withColumn("opens", F.monotonically_increasing_id() % (1 << 33) == 0)
        )
        join_condition = F.expr(
            "if(is_blank, map_contains_key(listings, int(block)), opens)"
        )
        joined = item_side.hint("shuffle_replicate_nl").join(
            blocks.withColumn("is_blank", F.isnull("queries")), join_condition
        )
        scoring_input = joined.selectExpr(
            "queries", "listings[int(block)] AS cells", "item_id", term.column
        )
        return scoring_input.mapInArrow(score_stream, schema)

    return reduce(
        lambda acc, df: acc.union(df),
        [score_group(*group) for group in enumerate(group_starts)],
    )


def load(terms: Sequence[ScoreTerm]) -> Column:
    """Return an aggregate for the weighted row count, where a row with long vectors counts as multiple rows."""
    n_entries = sum(F.size(term.column) for term in terms)
    return F.coalesce(
        F.sum(F.greatest(n_entries / ENTRIES_PER_ROW, F.lit(1))), F.lit(0)
    )


def compute_block_count(
    rows: DataFrame, terms: Sequence[ScoreTerm], rows_per_block: int
) -> int:
    return max(1, ceil(rows.agg(load(terms)).first()[0] / rows_per_block))


def rank_matches(scored: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        scored, "query_id", [round_score("score").desc(), "item_id"], k
    )


def build_exclusions(pairs: DataFrame, query_col: str, item_col: str) -> DataFrame:
    """Build bonuses of negative infinity that exclude the given pairs."""
    distinct_pairs = pairs.select(
        F.col(query_col).alias("query_id"), F.col(item_col).alias("item_id")
    ).distinct()
    return distinct_pairs.withColumn("bonus", F.lit(-np.inf))


def build_self_exclusions(queries: DataFrame) -> DataFrame:
    """Build bonuses that prevent each query from matching the item with the same id."""
    return queries.select(
        "query_id", F.col("query_id").alias("item_id"), F.lit(-np.inf).alias("bonus")
    )


def _build_query_side(
    queries: DataFrame,
    bonuses: DataFrame | None,
    terms: Sequence[ScoreTerm],
    *extra_cols: str,
) -> DataFrame:
    """Union queries and bonuses into one DataFrame. Bonus rows have a non-null ``bonus``."""
    query_side = queries.select(
        *extra_cols, "query_id", *[term.column for term in terms]
    )
    if bonuses is None:
        return query_side
    return query_side.unionByName(
        bonuses.select(*extra_cols, "query_id", "item_id", "bonus"),
        allowMissingColumns=True,
    )


def _scores_schema(queries: DataFrame, terms: Sequence[ScoreTerm]) -> str:
    term_fields = ", ".join(f"{term.output} double" for term in terms)
    return f"query_id {queries.schema['query_id'].dataType.simpleString()}, item_id bigint, score double, {term_fields}"


def _score_broadcast_queries(
    query_side: pa.Table,
    items: DataFrame,
    terms: Sequence[ScoreTerm],
    k: int | None,
    schema: str,
) -> DataFrame:
    """Score a small query side, captured in the task closure, against each item batch without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_tile(query_side, pa.table(batch), terms, k).to_batches()

    return items.select("item_id", *[term.column for term in terms]).mapInArrow(
        score_batches, schema
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= STREAMED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _top_k_per_cell(
    tables: Iterator[pa.Table], term: ScoreTerm, k: int
) -> list[pa.Table]:
    """Return each cell's top k scores per query, given rows of serialized ``queries`` followed by item rows."""
    pending_queries = []
    queries_by_cell = {}
    top_matches = {}
    for table in tables:
        pending_queries += [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in table["queries"].drop_null()
        ]
        items = table.drop_columns("queries")[
            len(table) - table["queries"].null_count :
        ]
        if pending_queries and len(items):
            queries_by_cell = _group_by_cell(pa.concat_tables(pending_queries))
            pending_queries = []
        chunk_size = max(1, len(items) * SCORED_BYTES // max(1, items.nbytes))
        for start in range(0, len(items), chunk_size):
            chunk = items[start : start + chunk_size].combine_chunks()
            for cell, queries in queries_by_cell.items():
                matches = _score_tile(
                    queries,
                    chunk.filter((chunk["cells"].to_numpy() & cell) != 0),
                    [term],
                    k,
                )
                top_matches[cell] = (
                    _top_k_per_query(pa.concat_tables([top_matches[cell], matches]), k)
                    if cell in top_matches
                    else matches
                )
    return list(top_matches.values())


def _group_by_cell(queries: pa.Table) -> dict[int, pa.Table]:
    query_cells = queries["cells"].to_numpy()
    return {
        cell: queries.filter(query_cells == cell) for cell in np.unique(query_cells)
    }


def _top_k_per_query(scored: pa.Table, k: int) -> pa.Table:
    """Return the top k rows per query, using the same ordering as ``rank_matches``."""
    query_indices = find_indices(scored["query_id"], pc.unique(scored["query_id"]))
    order = np.lexsort(
        (
            scored["item_id"].to_numpy(),
            -scored["score"].to_numpy().round(SCORE_DECIMALS),
            query_indices,
        )
    )
    return scored.take(
        order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
    )


def _score_tile(
    query_side: pa.Table, items: pa.Table, terms: Sequence[ScoreTerm], k: int | None
) -> pa.Table:
    """Score one tile's queries against its items, applying any bonuses in ``query_side``."""
    queries = (
        query_side.filter(pc.field("bonus").is_null())
        if "bonus" in query_side.column_names
        else query_side
    )
    items = items.sort_by("item_id")
    names = ["query_id", "item_id", "score", *[term.output for term in terms]]
    if not (queries.num_rows and items.num_rows):
        return pa.table(
            [
                queries["query_id"][:0],
                items["item_id"][:0],
                *[np.empty(0)] * (len(names) - 2),
            ],
            names,
        )

    scorers = [_TermScorer(term, queries, items) for term in terms]
    bonuses = (
        _BonusMatrix(query_side, queries, items)
        if query_side.num_rows > queries.num_rows
        else None
    )
    chunk_size = max(1, SCORES_PER_SLAB // items.num_rows)
    matches = []
    for start in range(0, queries.num_rows, chunk_size):
        stop = min(start + chunk_size, queries.num_rows)
        term_scores = [scorer.scores(start, stop) for scorer in scorers]
        scores = terms[0].weight * term_scores[0]
        for term, term_score in zip(terms[1:], term_scores[1:]):
            scores += term.weight * term_score
        if bonuses:
            bonuses.add_to(scores, start, stop)
        columns = np.indices(scores.shape)[1] if k is None else top_k_columns(scores, k)
        rows, positions = np.nonzero(
            np.take_along_axis(scores, columns, axis=1) > -np.inf
        )
        columns = columns[rows, positions]
        matches.append(
            [
                rows + start,
                columns,
                *[values[rows, columns] for values in (scores, *term_scores)],
            ]
        )
    rows, columns, *values = map(np.concatenate, zip(*matches))
    return pa.table(
        [queries["query_id"].take(rows), items["item_id"].take(columns), *values], names
    )


class _TermScorer:
    """Scores one term for a tile, using a dense product for common keys and an inverted index for rare keys."""

    def __init__(self, term: ScoreTerm, queries: pa.Table, items: pa.Table):
        self._measure = term.measure
        self._queries = Vectors(queries[term.column])
        self._items = Vectors(items[term.column])
        if term.measure == "cosine":
            self._queries.normalize()
            self._items.normalize()
        keys = pc.unique(self._items.keys)
        item_keys = find_indices(self._items.keys, keys)
        query_keys = find_indices(self._queries.keys, keys)
        key_counts = np.bincount(item_keys, minlength=len(keys))
        is_common = key_counts >= DENSITY_THRESHOLD * len(self._items)
        common_keys = keys.filter(pa.array(is_common))
        self._dense_queries, self._dense_items = self._queries.dense(
            common_keys
        ), self._items.dense(common_keys)

        rare_entries = np.flatnonzero(~is_common[item_keys])
        self._postings = rare_entries[np.argsort(item_keys[rare_entries])]
        # Append an empty posting list for query keys that appear in no item (index -1).
        lengths = np.append(np.where(is_common, 0, key_counts), 0)
        self._lengths = lengths[query_keys]
        self._starts = (np.cumsum(lengths) - lengths)[query_keys]

    def scores(self, start: int, stop: int) -> np.ndarray:
        """Return the scores of queries ``start:stop`` against all items, in column-major order."""
        products = (self._dense_items @ self._dense_queries[start:stop].T).T
        entries = np.arange(*np.searchsorted(self._queries.rows, [start, stop]))
        item_entries = self._postings[
            expand_ranges(self._starts[entries], self._lengths[entries])
        ]
        query_entries = np.repeat(entries, self._lengths[entries])
        indices = (
            self._queries.rows[query_entries] - start,
            self._items.rows[item_entries],
        )
        np.add.at(
            products,
            indices,
            self._queries.values[query_entries] * self._items.values[item_entries],
        )
        if self._measure == "jaccard":
            products /= np.maximum(
                self._queries.sizes[start:stop, None] + self._items.sizes - products, 1
            )
        return products


class _BonusMatrix:
    """A tile's bonuses as a sparse query-by-item matrix in coordinate (COO) format, sorted by query."""

    def __init__(self, query_side: pa.Table, queries: pa.Table, items: pa.Table):
        pairs = query_side.select(["query_id", "item_id", "bonus"]).drop_null()
        rows = find_indices(pairs["query_id"], queries["query_id"])
        columns = find_indices(pairs["item_id"], items["item_id"])
        in_tile = np.flatnonzero((rows >= 0) & (columns >= 0))
        order = in_tile[np.argsort(rows[in_tile])]
        self._rows = rows[order]
        self._columns = columns[order]
        self._values = pairs["bonus"].to_numpy()[order]

    def add_to(self, scores: np.ndarray, start: int, stop: int) -> None:
        entries = slice(*np.searchsorted(self._rows, [start, stop]))
        np.add.at(
            scores,
            (self._rows[entries] - start, self._columns[entries]),
            self._values[entries],
        )
