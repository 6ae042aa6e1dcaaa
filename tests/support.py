"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted trailing columns are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_row_sort_key,
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats within the tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _approx_equal(
            actual_row, expected_row, tolerance
        ), f"found {actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows where {len(expected_rows)} were expected"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final AQE plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files an action leaves on disk in a local session."""
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{round(value, 6) + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _approx_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right
