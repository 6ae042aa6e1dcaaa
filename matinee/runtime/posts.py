"""Multicast matrix rows to many tiles by writing them once per tile group (the ``audience`` column).

A shuffle duplicates a row for every destination tile. A message is written once, with a row bitmask
for each recipient. Each task streams its group's messages and retains only its own rows, so it holds
no more data than it would after a shuffle. The group size bounds how much each task has to read.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.runtime.bundles import (
    Arrays,
    Bundle,
    TileRequest,
    serialize_array,
    deserialize_array,
)
from matinee.runtime.scratch import persist_in_scope

TILES_PER_GROUP = 64

# Must be a multiple of 8 so that each message's bitmasks are byte-aligned.
ROWS_PER_MESSAGE = 32_768

# ``picks`` maps each recipient tile to its row bitmask, or to null if it receives all the data.
MESSAGE_SCHEMA = "audience int, source int, name string, first_row int, width int, data binary, picks map<int, binary>"
_ARROW_SCHEMA = pa.schema(
    {
        "audience": pa.int32(),
        "source": pa.int32(),
        "name": pa.string(),
        "first_row": pa.int32(),
        "width": pa.int32(),
        "data": pa.binary(),
        "picks": pa.map_(pa.int32(), pa.binary()),
    }
)


def posted(source: int, rows: np.ndarray, orders: Iterable[TileRequest]) -> pa.Table:
    """Encode the same arrays as ``bundles.addressed`` in ``MESSAGE_SCHEMA`` rows. ``orders`` must be sorted by tile."""
    messages = []
    for group_id, group_requests in groupby(
        orders, lambda request: request[0] // TILES_PER_GROUP
    ):
        indices_by_tile, is_needed = {}, np.zeros(len(rows), bool)
        for tile, indices, arrays in group_requests:
            indices_by_tile[tile], is_needed[indices] = indices, True
            messages += [
                (group_id, source, name, 0, 1, serialize_array(values), {tile: None})
                for name, values in arrays.items()
            ]
        row_ids = np.flatnonzero(is_needed)
        masks = {
            tile: np.packbits(np.isin(row_ids, indices, kind="table"))
            for tile, indices in indices_by_tile.items()
        }
        for start in range(0, max(1, len(row_ids)), ROWS_PER_MESSAGE):
            end = start + ROWS_PER_MESSAGE
            chunk_masks = {
                tile: mask[start // 8 : end // 8].tobytes()
                for tile, mask in masks.items()
            }
            messages.append(
                (
                    group_id,
                    source,
                    "rows",
                    start,
                    rows.shape[1],
                    serialize_array(rows[row_ids[start:end]]),
                    chunk_masks,
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, message)) for message in messages], _ARROW_SCHEMA
    )


def build_tile_groups(bundles: DataFrame, n_tiles: int) -> list[DataFrame]:
    """Cache each tile group's bundles plus a placeholder row per tile, with one tile per partition."""
    placeholders = bundles.sparkSession.range(n_tiles, numPartitions=1).selectExpr(
        "int(id) AS tile"
    )
    return [
        persist_in_scope(group)
        for group in split_by_tile_group(
            bundles.unionByName(placeholders, allowMissingColumns=True), n_tiles
        )
    ]


def split_by_tile_group(rows: DataFrame, n_tiles: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per tile group, repartitioned to one ``tile`` per partition."""
    for start in range(0, n_tiles, TILES_PER_GROUP):
        end = min(n_tiles, start + TILES_PER_GROUP)
        yield rows.filter(F.col("tile").between(start, end - 1)).repartitionById(
            end - start, "tile"
        )


def map_tile_messages(
    tile_groups: Sequence[DataFrame],
    messages: DataFrame,
    func: Callable[[int, list[Bundle], list[Arrays]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's id, its cached bundles and the arrays it received from each source.

    Every task scans its group's messages, so ``messages`` should be a table partitioned by ``audience``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = None
        bundle_buffers = defaultdict(dict)
        chunks = defaultdict(lambda: defaultdict(dict))
        for batch in batches:
            for row, data in zip(batch.drop_columns("data").to_pylist(), batch["data"]):
                tile, source, name = row["tile"], row["source"], row["name"]
                if row["first_row"] is None:
                    bundle_buffers[source][name] = pa.py_buffer(data.as_py())
                else:
                    chunks[source][name][row["first_row"]] = _select_rows(
                        data.as_buffer(), row["width"], row["picks"]
                    )
        if bundle_buffers:
            bundles = [
                Bundle(source, bundle_buffers[source])
                for source in sorted(bundle_buffers)
            ]
            yield from func(
                tile,
                bundles,
                [_concat_chunks(chunks.pop(source)) for source in sorted(chunks)],
            ).to_batches()

    def process_group(group_id: int, tile_group: DataFrame) -> DataFrame:
        # One join task per tile. Messages match the tile's placeholder row; bundles match the placeholder message.
        placeholder = messages.sparkSession.range(1, numPartitions=1).select(
            F.lit(group_id).alias("audience")
        )
        group_messages = placeholder.unionByName(
            messages.filter(F.col("audience") == group_id), allowMissingColumns=True
        ).coalesce(1)
        join_condition = F.expr(
            "if(kept.source IS NULL, map_contains_key(picks, tile), post.source IS NULL)"
        )
        coalesced_cols = [
            f"coalesce(post.{name}, kept.{name}) AS {name}"
            for name in ("source", "name", "data")
        ]
        joined = (
            group_messages.alias("post")
            .hint("shuffle_replicate_nl")
            .join(tile_group.alias("kept"), join_condition)
        )
        return joined.selectExpr(
            "tile", *coalesced_cols, "first_row", "width", "picks[tile] AS picks"
        ).mapInArrow(process_partition, schema)

    return reduce(
        lambda left, right: left.union(right),
        [process_group(*item) for item in enumerate(tile_groups)],
    )


def _select_rows(data: pa.Buffer, width: int, mask: bytes | None) -> np.ndarray:
    rows = deserialize_array(data).to_numpy(zero_copy_only=False).reshape(-1, width)
    if mask is not None:
        rows = rows.compress(
            np.unpackbits(np.frombuffer(mask, np.uint8), count=len(rows)), axis=0
        )
    return rows.ravel()


def _concat_chunks(arrays: dict[str, dict[int, np.ndarray]]) -> Arrays:
    return {
        name: np.concatenate([chunks[start] for start in sorted(chunks)])
        for name, chunks in arrays.items()
    }
