"""Tests for hash bucketing, Bloom filters and prefix sums under conditions that only very large tables reach."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matinee.llm import frames
from matinee.llm.arrays import hash_integers
from matinee.llm.parcels import PAYLOAD_SCHEMA, Buckets
from tests.support import assert_rows


def test_colocates_records_by_hash_with_millions_of_buckets(spark):
    buckets = Buckets.holding(spark, 100e12)
    assert buckets.n_buckets > 1_000_000 and buckets.run_length > 1

    def pack_batches(batches):
        for batch in batches:
            yield from buckets.pack(
                pa.table(batch), hash_integers(batch["key"].to_numpy())
            ).to_batches()

    def count_by_key(records):
        return records.group_by("key").aggregate([("id", "count")])

    payloads = (
        spark.range(0, 200, 1, 4)
        .withColumn("key", F.col("id") % 20)
        .mapInArrow(pack_batches, PAYLOAD_SCHEMA)
    )
    assert_rows(
        buckets.apply(payloads, count_by_key, "key bigint, id_count bigint"),
        [(key, 10) for key in range(20)],
    )


def test_overloaded_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "BLOOM_WORDS", 4)
    flagged = frames.add_bloom_filter_flag(
        spark.range(1_000), spark.range(0, 1_000, 10), ["id"], "flag"
    ).toPandas()
    assert (
        len(flagged) == 1_000
        and flagged.flag[flagged.id % 10 == 0].all()
        and flagged.flag.mean() < 0.6
    )


def test_prefix_sums_carry_across_stripes(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id DIV 7 AS stripe")
    prefix_sums = frames.add_exclusive_prefix_sum(
        df, "side", ["id"], F.col("id"), "before"
    ).select("id", "before")
    assert_rows(
        prefix_sums, [(i, int(np.arange(i % 2, i, 2).sum())) for i in range(100)]
    )
