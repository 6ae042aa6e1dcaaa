"""A directory of Parquet tables with atomic multi-table commits.

Each write creates a new subdirectory of data files, called a piece. ``commit`` then publishes a small
versioned manifest listing each table's pieces. If a job fails before committing, the previous manifest
remains current. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.runtime.filesystem import SharedPath
from matinee.runtime.scaling import skew_join, first_per_group
from matinee.runtime.scratch import create_scratch_folder

# A table is compacted once it has more pieces than this.
MAX_PIECES = 16


@dataclass
class _ManifestEntry:
    """A table's entry in the manifest. ``key`` and ``precedence`` are set only by upserts."""

    schema: dict
    pieces: list[str]
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Store:
    """A snapshot of the tables at a committed version (the latest by default), plus this instance's writes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        version: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder or create_scratch_folder(spark))
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        # The last batch ID included in this version, by stream name.
        self.last_batches: dict[str, int] = manifest.get("last_batches", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.folder} holds no table {name!r}")
        table = self._tables[name]
        if not table.key or len(table.pieces) == 1:
            return self._scan(table, table.pieces)
        # Merge on read. The base piece is by far the largest, so only its changed keys are merged.
        base = self._scan(table, table.pieces[:1])
        changed_keys = self._scan(table, table.pieces[1:]).select(*table.key)
        merged = self._winners(
            table,
            table.pieces[1:],
            rivals=skew_join(base, changed_keys, table.key, "left_semi"),
        )
        return skew_join(base, changed_keys, table.key, "left_anti").unionByName(merged)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[name] = _ManifestEntry(schema.jsonValue(), [])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._tables[name] = _ManifestEntry(
            rows.schema.jsonValue(), [self._write(name, rows)]
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Append ``rows`` to the table and return the written rows.

        ``transform`` may aggregate or sort rows. It is applied before writing and again during compaction.
        """
        rows = transform(rows)
        written = self._add(name, rows.schema, [self._write(name, rows)])
        self._merge_newest(name, transform)
        return written

    def append_routed(
        self, rows: DataFrame, table_name: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``table_name`` in one pass, keeping that table's ``columns``.

        Returns the appended rows by table name.
        """
        masked_columns = {
            column: F.when(
                F.col("table").isin(
                    [name for name in columns if column in columns[name]]
                ),
                F.col(column),
            )
            for column in sorted(set().union(*columns.values()))
        }
        folder = self._new_piece(next(iter(columns)))
        routed = (
            rows.withColumn("table", table_name)
            .withColumns(masked_columns)
            .select("table", *masked_columns)
        )
        routed.write.partitionBy("table").parquet(f"{self.folder}/{folder}")
        written = {}
        for name, table_columns in columns.items():
            piece = f"{folder}/table={name}"
            pieces = [piece] if self._path(piece).exists() else []
            written[name] = self._add(name, rows.select(*table_columns).schema, pieces)
            self._merge_newest(name, _identity)
        return written

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        precedence: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same non-null key. Only the incoming rows are written.

        With ``precedence``, each key keeps the one row that ranks highest on those columns, regardless of write order.
        Returns the written rows.
        """
        written = self._add(name, rows.schema, [self._write(name, rows)])
        table = self._tables[name]
        table.key, table.precedence = key, precedence
        if self.is_fragmented(name):
            base, *deltas = table.pieces
            if (
                sum(self._path(piece).size() for piece in deltas)
                < self._path(base).size() / 4
            ):
                table.pieces = [base, self._write(name, self._winners(table, deltas))]
            else:
                self.replace(name, self.read(name))
        return written

    def is_fragmented(self, name: str) -> bool:
        return len(self._tables[name].pieces) > MAX_PIECES

    def commit(self) -> None:
        """Atomically publish all pending writes and ``last_batches`` as a new version."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self._manifest(self.version + 1).publish_text(
            json.dumps({"last_batches": self.last_batches, "tables": tables})
        )
        self.version += 1

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{relative_path}")

    def _manifest(self, version: int) -> SharedPath:
        return self._path(f"_versions/{version}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous version numbers."""
        version, step = 0, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _new_piece(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex}"

    def _write(self, name: str, rows: DataFrame) -> str:
        piece = self._new_piece(name)
        rows.write.parquet(f"{self.folder}/{piece}")
        return piece

    def _add(self, name: str, schema: StructType, pieces: list[str]) -> DataFrame:
        if name not in self:
            self.create(name, schema)
        table = self._tables[name]
        stored_schema = StructType.fromJson(table.schema)
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in stored_schema
        }:
            raise ValueError(
                f"table {name!r} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        table.pieces = [*table.pieces, *pieces]
        return self._scan(table, pieces)

    def _merge_newest(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact an append-only table's newest pieces, stopping at a piece larger than all newer ones combined."""
        table = self._tables[name]
        if table.key or not self.is_fragmented(name):
            return
        sizes = [self._path(piece).size() for piece in table.pieces]
        start = len(table.pieces) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        table.pieces = [
            *table.pieces[:start],
            self._write(name, transform(self._scan(table, table.pieces[start:]))),
        ]

    def _scan(self, table: _ManifestEntry, pieces: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{piece}" for piece in pieces]
        return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(*paths)

    def _winners(
        self,
        table: _ManifestEntry,
        pieces: Sequence[str],
        rivals: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's current rows across upserted pieces. Older ``rivals`` rows apply only with precedence."""
        if table.precedence:
            rows = (
                self._scan(table, pieces)
                if rivals is None
                else self._scan(table, pieces).unionByName(rivals)
            )
            return first_per_group(
                rows,
                table.key,
                [F.desc_nulls_last(column) for column in table.precedence],
            )
        if len(pieces) == 1:
            return self._scan(table, pieces)
        piece_dfs = [
            self._scan(table, [piece]).withColumn("piece_no", F.lit(i))
            for i, piece in enumerate(pieces)
        ]
        deltas = reduce(lambda left, right: left.unionByName(right), piece_dfs)
        latest_piece_per_key = deltas.groupBy(*table.key).agg(
            F.max("piece_no").alias("piece_no")
        )
        return skew_join(
            deltas, latest_piece_per_key, [*table.key, "piece_no"], "left_semi"
        ).drop("piece_no")
