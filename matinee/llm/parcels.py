"""Hash partitioning for large numbers of small records, without Spark's per-row overhead.

Each task serializes its records into a compressed Arrow payload per bucket, and Spark shuffles the payloads.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.arrays import run_bounds

PAYLOAD_SCHEMA = "bucket int, parcel binary"

BUCKET_BYTES = 32 << 20
FAN_OUT = 1024


@dataclass(frozen=True)
class Buckets:
    """Hash buckets sized so that each fits in a task's memory.

    With a very high fan-out, each payload would hold just one record. Tasks therefore pack ranges of
    ``run_length`` consecutive buckets together. If ``run_length > 1``, a second shuffle separates them.
    """

    n_buckets: int
    n_tasks: int
    run_length: int

    @classmethod
    def holding(cls, spark: SparkSession, n_bytes: float) -> "Buckets":
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = n_tasks * max(1, ceil(n_bytes / BUCKET_BYTES / n_tasks))
        return cls(n_buckets, n_tasks, ceil(n_buckets / max(FAN_OUT, isqrt(n_buckets))))

    def pack(self, records: pa.Table, hashes: np.ndarray) -> pa.Table:
        """Serialize records into ``PAYLOAD_SCHEMA`` rows, assigning equal hashes to the same bucket."""
        bucket_ids = (hashes % np.uint64(self.n_buckets)).astype(np.int32)
        return _serialize_payloads(
            records.append_column("bucket", pa.array(bucket_ids)), self.run_length
        )

    def apply(
        self, payloads: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` once per bucket with all of its records, in no particular order."""

        def repack_by_bucket(group: pa.Table) -> pa.Table:
            return _serialize_payloads(_deserialize_payloads(group), 1)

        def process_bucket(group: pa.Table) -> pa.Table:
            return func(_deserialize_payloads(group).drop_columns("bucket"))

        if self.run_length > 1:
            salted = payloads.withColumn(
                "bucket", F.col("bucket") + F.spark_partition_id() % self.run_length
            )
            payloads = (
                salted.repartitionById(self.n_tasks, "bucket")
                .groupBy("bucket")
                .applyInArrow(repack_by_bucket, PAYLOAD_SCHEMA)
            )
        return (
            payloads.repartitionById(self.n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )


def _serialize_payloads(records: pa.Table, run_length: int) -> pa.Table:
    range_ids = records["bucket"].to_numpy() // run_length
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(range_ids[order])
    records = records.combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    payloads = []
    for start, end in pairwise(bounds):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records.take(order[start:end]))
        payloads.append(sink.getvalue().to_pybytes())
    bucket_ids = range_ids[order[bounds[:-1]]] * run_length
    return pa.table({"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())})


def _deserialize_payloads(group: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_py(), options=options).read_all()
        for payload in group["parcel"]
    ]
    return pa.concat_tables(tables).combine_chunks()
