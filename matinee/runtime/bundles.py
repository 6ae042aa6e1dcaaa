"""Bundles of named arrays, serialized for shuffling between tiles.

Shuffling one number per row costs tens of bytes each. A bundle reduces this to two or three bytes by
serializing each array as a single compressed value.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

BUNDLE_SCHEMA = "tile int, source int, name string, data binary"
_ARROW_SCHEMA = pa.schema(
    {"tile": pa.int32(), "source": pa.int32(), "name": pa.string(), "data": pa.binary()}
)

Arrays = Mapping[str, np.ndarray | pa.Array]

# (tile id, ascending indices of the matrix rows it needs, additional tile-specific arrays)
TileRequest = tuple[int, np.ndarray, Arrays]


class Bundle:
    """Named arrays from one source, stored compressed and deserialized on every access."""

    def __init__(self, source: int, packed: Mapping[str, pa.Buffer]):
        self.source, self._packed = source, packed

    def __getitem__(self, name: str) -> np.ndarray:
        return self.column(name).to_numpy(zero_copy_only=False)

    def column(self, name: str) -> pa.Array:
        return deserialize_array(self._packed[name])


def encode_bundles(source: int, tile_arrays: Iterable[tuple[int, Arrays]]) -> pa.Table:
    """Serialize each destination tile's arrays into ``BUNDLE_SCHEMA`` rows. Matrices are flattened."""
    rows = [
        {
            "tile": int(tile),
            "source": source,
            "name": name,
            "data": serialize_array(values),
        }
        for tile, arrays in tile_arrays
        for name, values in arrays.items()
    ]
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def addressed(source: int, rows: np.ndarray, orders: Iterable[TileRequest]) -> pa.Table:
    """Encode one bundle per tile with a copy of its requested matrix ``rows`` and its additional arrays."""
    return encode_bundles(
        source,
        ((tile, {"rows": rows[indices], **arrays}) for tile, indices, arrays in orders),
    )


def decode_bundles(rows: pa.Table) -> list[Bundle]:
    """Group the rows received by one tile into bundles, sorted by source."""
    by_source = defaultdict(dict)
    for source, name, data in zip(
        rows["source"].to_pylist(), rows["name"].to_pylist(), rows["data"]
    ):
        by_source[source][name] = data.as_buffer()
    return [Bundle(source, by_source[source]) for source in sorted(by_source)]


def deserialize_array(data: pa.Buffer) -> pa.Array:
    return (
        pq.ParquetFile(pa.BufferReader(data))
        .read(use_threads=False)[0]
        .combine_chunks()
    )


def serialize_array(values: np.ndarray | pa.Array) -> bytes:
    column = pa.array(values.ravel()) if isinstance(values, np.ndarray) else values
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            [column], pa.schema([pa.field("values", column.type, nullable=False)])
        ),
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
