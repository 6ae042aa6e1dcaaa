"""A streaming sink that writes to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matinee.runtime.scratch import scratch_scope
from matinee.sources.store import Store


def build_store_writer(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[Store, DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that updates the store through ``process_batch``. The caller sets a trigger and starts it.

    Each micro-batch's writes are committed atomically with its batch ID, keyed by the stream's ``name``. After
    a restart, Spark may replay the last batch: either it was committed and is skipped, or none of its writes
    are visible yet. The checkpoint is kept in the store directory so that the two stay in sync.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        if batch_id <= store.last_batches.get(name, -1):
            # Spark commits streaming state only for fully consumed batches, so run a no-op write.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(store, batch)
        store.last_batches[name] = batch_id
        store.commit()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/_checkpoints/{name}"
    )
    return writer.foreachBatch(commit_batch)
