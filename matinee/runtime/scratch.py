"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matinee.runtime.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 4

_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("releases")


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="matinee-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` or else the application exits."""
    folder = TemporaryFolder(spark, checkpoint_folder(spark))
    _cleanup_callbacks.get([]).append(folder.remove)
    return str(folder)


def persist_in_scope(rows: DataFrame) -> DataFrame:
    """Persist the partitions on executor disks until the enclosing ``scratch_scope`` or else the application exits."""
    _cleanup_callbacks.get([]).append(rows.unpersist)
    return rows.persist(StorageLevel.DISK_ONLY)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch folders and persisted data on exit. Required for long-running applications.

    DataFrames built in the block may depend on these folders, so write them out before it exits.
    """
    callbacks: list[Callable[[], object]] = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for callback in reversed(callbacks):
            callback()


def materialize(rows: DataFrame, *partitioned_by: str) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads it."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), *partitioned_by
    )


class RollingCheckpoint:
    """A sequence of checkpoints, each derived from the previous one, so only the latest is retained."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def hand_on(self, rows: DataFrame, *partitioned_by: str) -> DataFrame:
        """Like ``materialize``, but delete the previous checkpoint once the new one is written."""
        self._folders.append(
            TemporaryFolder(rows.sparkSession, checkpoint_folder(rows.sparkSession))
        )
        table = _write_and_reload(rows, str(self._folders[-1]), *partitioned_by)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return table

    def close(self) -> None:
        while self._folders:
            self._folders.pop().remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), value
            )
            for value in inputs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _write_and_reload(rows: DataFrame, folder: str, *partitioned_by: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, partitionBy=list(partitioned_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
