"""Approximate nearest neighbor search by inner product, using a forest of random-projection trees.

The forest is fitted on a sample and indexes every item. Each query probes the best leaves from a
priority queue shared by all trees, and the candidates in them are reranked exactly. The number of
leaves to probe is calibrated against a brute-force search for a sample of the queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import expand_ranges, matrix_to_list_array
from matinee.llm.arrays import split_by_weight, to_list_array, run_bounds
from matinee.llm.forest import Forest
from matinee.llm.frames import checkpoint_table
from matinee.runtime.scaling import skew_join, top_per_group

NEIGHBORS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
HITS_SCHEMA = (
    "query_id bigint, hits array<struct<negated_score: double, vec_id: bigint>>"
)

# Leaves are searched by branch, and the leaves that a query probes in a branch are encoded as a bitmask.
BRANCH_BITS = 5
TILE_BYTES = 8 << 20
SCORES_PER_BATCH = 4 << 20
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Forest shape, target recall, and size limits for the two samples collected to the driver."""

    n_trees: int = 8
    leaf_size: int = 128
    recall: float = 0.95
    sample_bytes: int = 16 << 20
    calibration_queries: int = 256
    seed: int = 42


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbors``, the number of leaves probed per query, and the recall measured on the sampled queries."""

    neighbors: DataFrame
    n_leaves: int
    recall: float


def nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find each query's top k items as ``query_id, rank, vec_id, score``, given two ``vec_id, embedding`` tables.

    The score is the inner product in double precision, ties go to the smaller id, and items with
    the same id as the query are excluded.

    Rows are dropped if their id is null or their vector is null, zero or has a null or non-finite
    element. Shorter vectors are zero-padded. Rows are deduplicated, and queries with the same id
    share one result list. Other columns are ignored, and an empty input produces no rows.
    """
    spark = items.sparkSession
    queries = checkpoint_table(_filter_valid_embeddings(queries).distinct())
    items = checkpoint_table(_cap_duplicate_vectors(_filter_valid_embeddings(items), k))
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_items, item_dim, max_norm = items.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    if not n_queries or not n_items:
        return SearchResult(spark.createDataFrame([], NEIGHBORS_SCHEMA), 0, 1.0)

    dim = max(query_dim, item_dim)
    sample = _to_embedding_matrix(
        _sample(items, n_items, ceil(settings.sample_bytes / (8 * dim))), dim
    )
    depth = max(0, (n_items // max(settings.leaf_size, 4 * k)).bit_length() - 1)
    forest = Forest.fit(
        sample, max_norm, settings.n_trees if depth else 1, depth, settings.seed
    )
    calibration_queries = _sample(queries, n_queries, settings.calibration_queries)
    n_leaves, recall = _calibrate_probe_count(
        forest, calibration_queries, items, dim, k, settings.recall
    )

    index = _build_index(items, forest, dim)
    probes = _build_query_probes(queries, forest, dim, n_leaves)
    neighbors = _merge_hits(_rerank(probes, index, dim, k), k, forest.n_trees)
    return SearchResult(neighbors, n_leaves, recall)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _cap_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector. Ties are broken by id, so the rest never reach a top k."""
    hashed = items.distinct().withColumn("hash", F.xxhash64("embedding"))
    return top_per_group(hashed, ["hash", "embedding"], ["vec_id"], k + 1).select(
        *items.columns
    )


def _sample(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` rows, selected by a hash of their ids."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("vec_id"), 12) / 2**52
    return (
        df.filter(uniform_hash < (1.25 * max_rows + 32) / n_rows)
        .orderBy(uniform_hash, "embedding")
        .limit(max_rows)
        .toArrow()
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _calibrate_probe_count(
    forest: Forest,
    queries: pa.Table,
    items: DataFrame,
    dim: int,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the number of leaves to probe per query to reach the target recall, and the recall achieved."""
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(queries, dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(
                batch, np.full(len(batch), 8 * dim), TILE_BYTES
            ):
                all_pairs = [(np.arange(len(vectors)), np.arange(len(chunk)))]
                yield from _top_k_hits(
                    query_ids, vectors, chunk, all_pairs, k
                ).to_batches()

    hits = items.mapInArrow(brute_force_search, HITS_SCHEMA).select(
        "query_id", F.inline("hits")
    )
    nearest = checkpoint_table(
        top_per_group(hits, "query_id", ["negated_score", "vec_id"], k).select(
            "query_id", "vec_id"
        )
    )
    ground_truth = (
        items.join(F.broadcast(nearest), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(ground_truth):
        return forest.n_trees, 1.0

    truth_leaves = forest.leaves(_to_embedding_matrix(ground_truth, dim))
    truth_query_ids = ground_truth["query_id"].to_numpy()
    searches = list(forest.searches(vectors))
    remaining = [truth_leaves[truth_query_ids == query_id] for query_id in query_ids]
    n_expected = sum(map(len, remaining))
    n_found = 0
    n_leaves = 0
    while n_found < min(target_recall, 1) * n_expected or n_leaves < forest.n_trees:
        step = max(1, n_leaves // 16)
        for i, search in enumerate(searches):
            is_found = (remaining[i][:, :, None] == list(islice(search, step))).any(
                axis=(1, 2)
            )
            remaining[i] = remaining[i][~is_found]
            n_found += int(is_found.sum())
        n_leaves += step
    return n_leaves, n_found / n_expected


def _build_index(items: DataFrame, forest: Forest, dim: int) -> DataFrame:
    """Return one ``branch, leaves, vec_id, embedding`` row per item and tree, with its leaf as a bitmask."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "homes",
                matrix_to_list_array(forest.leaves(_to_embedding_matrix(batch, dim))),
            )

    assigned = checkpoint_table(
        items.mapInArrow(assign_leaves, f"{items.schema.toDDL()}, homes array<bigint>")
    )
    return assigned.select("*", F.explode("homes").alias("leaf")).selectExpr(
        f"shiftright(leaf, {BRANCH_BITS}) AS branch",
        f"shiftleft(1L, int(leaf % {1 << BRANCH_BITS})) AS leaves",
        "vec_id",
        "embedding",
    )


def _build_query_probes(
    queries: DataFrame, forest: Forest, dim: int, n_leaves: int
) -> DataFrame:
    """Return one ``branch, leaves, vec_id, embedding`` row per query and probed branch."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(
                batch, np.full(len(batch), 8 * (dim + n_leaves)), TILE_BYTES
            ):
                probed_leaves = np.sort(
                    [
                        list(islice(search, n_leaves))
                        for search in forest.searches(_to_embedding_matrix(chunk, dim))
                    ]
                )
                rows = np.repeat(np.arange(len(chunk)), probed_leaves.shape[1])
                leaves = probed_leaves.ravel()
                run_starts = run_bounds(rows, leaves >> BRANCH_BITS)[:-1]
                leaf_masks = np.bitwise_or.reduceat(
                    1 << leaves % (1 << BRANCH_BITS), run_starts
                )
                probes = pa.StructArray.from_arrays(
                    [leaves[run_starts] >> BRANCH_BITS, leaf_masks],
                    ["branch", "leaves"],
                )
                yield chunk.append_column(
                    "stops", to_list_array(probes, run_bounds(rows[run_starts]))
                )

    schema = (
        f"{queries.schema.toDDL()}, stops array<struct<branch: bigint, leaves: bigint>>"
    )
    return checkpoint_table(queries.mapInArrow(route_queries, schema)).select(
        F.inline("stops"), "vec_id", "embedding"
    )


def _rerank(probes: DataFrame, index: DataFrame, dim: int, k: int) -> DataFrame:
    """Return each query's top ``hits`` per tile. A branch with many items or queries is split into several tiles."""

    def rank_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_query"])
        items = tile.filter(pc.invert(tile["is_query"]))
        query_masks = queries["leaves"].to_numpy()
        item_masks = items["leaves"].to_numpy()
        candidate_groups = [
            (np.flatnonzero(query_masks & leaf), np.flatnonzero(item_masks == leaf))
            for leaf in np.unique(item_masks)
        ]
        return _top_k_hits(
            queries["vec_id"].to_numpy(),
            _to_embedding_matrix(queries, dim),
            items,
            candidate_groups,
            k,
        )

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) * 8 * (dim + k) / TILE_BYTES)

    is_query = F.col("is_query")
    combined = probes.withColumn("is_query", F.lit(True)).unionByName(
        index.withColumn("is_query", F.lit(False))
    )
    grid_shapes = combined.groupBy("branch").agg(
        count_chunks(is_query).alias("n_rows"),
        count_chunks(~is_query).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row_start = F.pmod(F.xxhash64("vec_id"), n_rows) * n_columns
    column = F.pmod(F.xxhash64("vec_id"), n_columns)
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = skew_join(
        combined, checkpoint_table(grid_shapes.filter(n_rows * n_columns > 0)), "branch"
    ).select(
        *combined.columns,
        F.explode(F.when(is_query, row_tiles).otherwise(column_tiles)).alias("tile"),
    )
    return tiles.groupBy("branch", "tile").applyInArrow(rank_tile, HITS_SCHEMA)


def _top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_rows: pa.Table | pa.RecordBatch,
    candidate_groups: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return the top k items from each query's candidate groups as ``HITS_SCHEMA`` rows.

    Matrix products are only used to shortlist candidates. Their rounding depends on the matrix shapes,
    so the shortlist is rescored one dimension at a time, which gives a pair the same score in every tile.
    """
    item_ids = item_rows["vec_id"].to_numpy()
    items = _to_embedding_matrix(item_rows, queries.shape[1])
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(items, axis=1).max(initial=0)
    )
    top_scores = np.full((len(queries), k), np.finfo(float).min / 2)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_indices, item_indices in candidate_groups:
        for rows in np.array_split(
            query_indices,
            len(query_indices) * len(item_indices) // SCORES_PER_BATCH + 1,
        ):
            scores = queries[rows] @ items[item_indices].T
            scores[query_ids[rows, None] == item_ids[item_indices]] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -k, axis=1
            )[:, -k:]
            hit_rows, columns = np.nonzero(
                scores >= (top_scores[rows, 0] - tolerance[rows])[:, None]
            )
            shortlist.append(
                (rows[hit_rows], item_indices[columns], scores[hit_rows, columns])
            )
    rows, columns, scores = map(np.concatenate, zip(*shortlist))
    keep_mask = scores >= top_scores[rows, 0] - tolerance[rows]
    rows = rows[keep_mask]
    columns = columns[keep_mask]

    negated_scores = np.zeros(len(rows))
    for query_components, item_components in zip(queries.T.copy(), items.T.copy()):
        negated_scores -= query_components.take(rows) * item_components.take(columns)
    order = np.lexsort((item_ids[columns], negated_scores, rows))
    order = order[expand_ranges(0, np.diff(run_bounds(rows[order]))) < k]
    bounds = run_bounds(rows[order])
    hits = pa.StructArray.from_arrays(
        [negated_scores[order], item_ids[columns[order]]], ["negated_score", "vec_id"]
    )
    return pa.table(
        {
            "query_id": query_ids[rows[order[bounds[:-1]]]],
            "hits": to_list_array(hits, bounds),
        }
    )


def _merge_hits(hits: DataFrame, k: int, n_trees: int) -> DataFrame:
    """Merge hits into ``NEIGHBORS_SCHEMA`` rows. An item appears at most once per tree, so k * n_trees hits suffice."""
    candidates = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, k * n_trees
    )
    top_hits = hits.groupBy("query_id").agg(
        F.slice(F.array_distinct(candidates), 1, k).alias("hits")
    )
    return top_hits.select("query_id", F.posexplode("hits")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.negated_score AS score"
    )
