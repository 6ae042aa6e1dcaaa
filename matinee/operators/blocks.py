"""User-movie pairs, partitioned into blocks once for reuse by iterative algorithms.

A user block holds all pairs of its users, so per-user computation is local to the task. A movie
block tracks which of its movies each user block references. In each iteration the two block types
exchange bundles of per-movie data, and the pairs themselves are never converted back to rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import find_indices
from matinee.runtime.bundles import (
    BUNDLE_SCHEMA,
    Arrays,
    Bundle,
    TileRequest,
    addressed,
    encode_bundles,
    decode_bundles,
)
from matinee.runtime.posts import (
    MESSAGE_SCHEMA,
    split_by_tile_group,
    build_tile_groups,
    posted,
    map_tile_messages,
)
from matinee.runtime.scaling import repartition_by_tile
from matinee.runtime.scratch import RollingCheckpoint, materialize

# A movie block mostly handles sums, so it can serve several user blocks' worth of pairs.
USER_BLOCKS_PER_MOVIE_BLOCK = 2

# The lineage of an exchange is truncated after this many shuffles.
SHUFFLES_PER_PLAN = 14

PRIME = 2**31 - 1
MULTIPLIER = 48_271

Batches = Iterator[pa.RecordBatch]

# A function that builds messages from a block id, a matrix and tile requests, and the messages one block receives.
PackFn = Callable[[int, np.ndarray, Iterable[TileRequest]], pa.Table]
ReceivedMessages = list[Bundle] | list[Arrays]


@dataclass(frozen=True)
class BlockSlice:
    """A user block's pairs for one movie block, sorted by movie: per-movie counts, user indices and values."""

    movie_block: int
    counts: np.ndarray
    users: np.ndarray
    values: np.ndarray


class UserBlock:
    """Pairs in ``user_ids`` order, stored as per-user ``counts``, local movie indices (``movies``) and ``values``.

    Movies are indexed by movie block and then by id, and ``bounds`` holds each movie block's start offset.
    """

    def __init__(self, block_id: int, bundles: ReceivedMessages):
        (arrays,) = bundles
        self.number = block_id
        self.user_ids = arrays["user_ids"]
        self.counts = arrays["counts"]
        self.bounds = arrays["bounds"]
        self.movies = arrays["movies"]
        self.values = arrays["values"]

    def users(self) -> np.ndarray:
        """Return each pair's index into ``user_ids``."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def shares(self) -> Iterator[BlockSlice]:
        keys = self.movies.astype(np.int64)
        keys <<= 32
        keys |= np.arange(len(keys), dtype=np.int32)
        keys.sort()
        user_indices = self.users()
        for movie_block, (start, end) in enumerate(
            pairwise(np.searchsorted(keys, self.bounds << 32))
        ):
            if start < end:
                counts = np.bincount((keys[start:end] >> 32) - self.bounds[movie_block])
                pair_indices = keys[start:end] & 0xFFFFFFFF
                yield BlockSlice(
                    movie_block,
                    counts,
                    user_indices[pair_indices],
                    self.values[pair_indices],
                )

    def received(self, bundles: ReceivedMessages) -> np.ndarray:
        """Assemble the messages from ``MovieBlock.send`` into a matrix with one row per local movie index."""
        return np.concatenate([bundle["rows"] for bundle in bundles]).reshape(
            self.bounds[-1], -1
        )


class MovieBlock:
    """Sorted ``movie_ids``, plus each user block's stored bundle (``kept``) and movie indices (``places``)."""

    def __init__(self, block_id: int, bundles: list[Bundle]):
        ids_by_user_block = [bundle["movie_ids"] for bundle in bundles]
        self.number, self.kept = block_id, bundles
        self.movie_ids = (
            pc.unique(pa.chunked_array(ids_by_user_block)).sort().to_numpy()
        )
        self.places = [
            np.searchsorted(self.movie_ids, ids) for ids in ids_by_user_block
        ]

    def counts(self) -> np.ndarray:
        """Return the number of pairs per movie across all user blocks."""
        counts = np.zeros(len(self.movie_ids), np.int64)
        for bundle, indices in zip(self.kept, self.places):
            counts[indices] += bundle["counts"]
        return counts

    def send(self, matrix: np.ndarray, pack: PackFn = addressed) -> pa.Table:
        """Build messages that send each user block the matrix rows for the movies it references."""
        return pack(
            self.number,
            matrix,
            (
                (bundle.source, indices, {})
                for bundle, indices in zip(self.kept, self.places)
            ),
        )


@dataclass(frozen=True)
class BlockSet[Block: (UserBlock, MovieBlock)]:
    """All blocks of one type. Within one query plan, Spark reuses their shuffle across all cogroups."""

    kind: type[Block]
    count: int
    kept: DataFrame
    audiences: Sequence[DataFrame] = ()

    def in_audiences(self) -> "Blocks[Block]":
        """Return a copy split into tile groups, as required by a ``BlockExchange`` with ``by_posts`` set."""
        return replace(self, audiences=build_tile_groups(self.kept, self.count))

    def meet(
        self,
        df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = BUNDLE_SCHEMA,
        post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` by ``tile`` and apply ``func`` to each block and its rows.

        Blocks cached in tile groups are not reshuffled. Columns that ``post_shuffle`` adds to the rows are not shuffled.
        """
        block_cls = self.kind

        def apply_to_block(block_data: pa.Table, rows: pa.Table) -> pa.Table:
            return (
                func(
                    block_cls(
                        block_data["tile"][0].as_py(), decode_bundles(block_data)
                    ),
                    rows,
                )
                if len(block_data)
                else pa.table({})
            )

        def cogroup_by_tile(blocks_df: DataFrame, rows_df: DataFrame) -> DataFrame:
            # Re-alias the columns to avoid an ambiguous self-join when the rows derive from the same blocks.
            aliased = blocks_df.select(
                *[F.col(name).alias(name) for name in blocks_df.columns]
            )
            return (
                aliased.groupBy("tile")
                .cogroup(post_shuffle(rows_df).groupBy("tile"))
                .applyInArrow(apply_to_block, schema)
            )

        if not self.audiences:
            return cogroup_by_tile(
                repartition_by_tile(self.kept, self.count),
                repartition_by_tile(df, self.count),
            )
        bundles = [
            tile_group.filter(F.isnotnull("source")) for tile_group in self.audiences
        ]
        return reduce(
            lambda left, right: left.union(right),
            map(cogroup_by_tile, bundles, split_by_tile_group(df, self.count)),
        )


class BlockExchange:
    """Iterative message passing between blocks, each step computed from the last. Close it once results are written.

    Shuffled bundles have the lowest startup cost, but duplicate a row for every block that needs it and stay on disk
    until Spark cleans up. With ``by_posts``, each step runs a job, and rows are stored once per tile group and deleted once read.
    """

    def __init__(self, by_posts: bool):
        self.pack, self.schema = (
            (posted, MESSAGE_SCHEMA) if by_posts else (addressed, BUNDLE_SCHEMA)
        )
        self._by_posts = by_posts
        self._relay = RollingCheckpoint()
        self._n_shuffles = 0

    def deliver[Block: (UserBlock, MovieBlock)](
        self,
        messages: DataFrame,
        blocks: BlockSet[Block],
        func: Callable[[Block, ReceivedMessages], pa.Table],
        schema: str = "",
    ) -> DataFrame:
        """Apply ``func`` to each block and its messages. Return the next messages, unless a ``schema`` is given."""
        block_cls = blocks.kind
        schema = schema or self.schema
        if self._by_posts:
            checkpointed = self._relay.hand_on(messages, "audience")
            return map_tile_messages(
                blocks.audiences,
                checkpointed,
                lambda block_id, bundles, received: func(
                    block_cls(block_id, bundles), received
                ),
                schema,
            )
        self._n_shuffles += 1
        if self._n_shuffles % SHUFFLES_PER_PLAN == 0:
            messages = self._relay.hand_on(messages)
        return blocks.meet(
            messages, lambda block, rows: func(block, decode_bundles(rows)), schema
        )

    def close(self) -> None:
        self._relay.close()


def partition_into_blocks(
    pairs: DataFrame,
    n_user_blocks: int,
    get_extra_arrays: Callable[[BlockSlice], Arrays] | None = None,
    *,
    prepare: Callable[[Batches], Batches] = iter,
    n_movie_blocks: int | None = None,
) -> tuple[BlockSet[UserBlock], BlockSet[MovieBlock]]:
    """Partition ``tile, user_id, movie_id, value`` rows into user and movie blocks. ``tile`` is the user block id.

    ``get_extra_arrays`` returns the arrays a movie block stores for each slice in addition to movie ids and counts.
    ``prepare`` can preprocess a block's rows, which it receives sorted by user and movie, nulls first.
    """
    n_movie_blocks = n_movie_blocks or ceil(n_user_blocks / USER_BLOCKS_PER_MOVIE_BLOCK)

    def generate_bundles(
        block_id: int, user_arrays: Arrays, movie_ids: np.ndarray
    ) -> Iterator[tuple[int, Arrays]]:
        yield block_id, user_arrays
        ids_by_movie_block = np.split(movie_ids, user_arrays["bounds"][1:])
        for block_slice in UserBlock(block_id, [user_arrays]).shares():
            movie_arrays = {
                "movie_ids": ids_by_movie_block[block_slice.movie_block],
                "counts": block_slice.counts,
            }
            yield n_user_blocks + block_slice.movie_block, (
                {**movie_arrays, **get_extra_arrays(block_slice)}
                if get_extra_arrays
                else movie_arrays
            )

    def encode_partition(batches: Batches) -> Batches:
        batches = prepare(batches)
        if first_batch := next(batches, None):
            block_id = first_batch["tile"][0].as_py()
            user_arrays, movie_ids = _build_user_block_arrays(
                chain([first_batch], batches), n_movie_blocks
            )
            yield from encode_bundles(
                block_id, generate_bundles(block_id, user_arrays, movie_ids)
            ).to_batches()

    sorted_pairs = pairs.repartitionById(n_user_blocks, "tile").sortWithinPartitions(
        "user_id", "movie_id", "value"
    )
    blocks_df = materialize(sorted_pairs.mapInArrow(encode_partition, BUNDLE_SCHEMA))
    tile = F.col("tile")
    return (
        BlockSet(UserBlock, n_user_blocks, blocks_df.filter(tile < n_user_blocks)),
        BlockSet(
            MovieBlock,
            n_movie_blocks,
            blocks_df.filter(tile >= n_user_blocks).withColumn(
                "tile", tile - n_user_blocks
            ),
        ),
    )


def assign_movie_blocks(df: DataFrame, blocks: BlockSet[MovieBlock]) -> DataFrame:
    """Add a ``tile`` column with the id of the block that holds each row's ``movie_id``."""
    return df.withColumn(
        "tile",
        _movie_block_id(F.col("movie_id").cast("bigint"), blocks.count).cast("int"),
    )


def _movie_block_id[Ids: (np.ndarray, Column)](ids: Ids, n_blocks: int) -> Ids:
    """Hash movie ids to block ids using plain arithmetic, so that NumPy and Spark give identical results."""
    return (ids % PRIME + PRIME) * MULTIPLIER % PRIME % n_blocks


def _build_user_block_arrays(
    batches: Iterator[pa.RecordBatch], n_movie_blocks: int
) -> tuple[Arrays, np.ndarray]:
    """Build the ``UserBlock`` arrays and the local index to movie id mapping from pairs sorted by user."""
    runs, movies, values = [], [], []
    for batch in batches:
        runs.append(
            np.unique(np.asarray(batch["user_id"], np.int64), return_counts=True)
        )
        movies.append(batch["movie_id"].to_numpy().astype(np.int64))
        values.append(batch["value"].to_numpy().astype(np.float32))
    run_ids, run_lengths = map(np.concatenate, zip(*runs))
    user_ids, first_run_indices = np.unique(run_ids, return_index=True)
    movies = pa.chunked_array(movies)
    values = np.concatenate(values)
    movie_ids = pc.unique(movies).to_numpy()
    movie_ids = movie_ids[
        np.lexsort((movie_ids, _movie_block_id(movie_ids, n_movie_blocks)))
    ]
    user_arrays = {
        "user_ids": user_ids,
        "counts": np.add.reduceat(run_lengths, first_run_indices),
        "bounds": np.searchsorted(
            _movie_block_id(movie_ids, n_movie_blocks), np.arange(n_movie_blocks + 1)
        ),
        "movies": find_indices(movies, pa.array(movie_ids)),
        "values": values,
    }
    return user_arrays, movie_ids
