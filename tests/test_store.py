"""Tests that store commits are atomic and that scratch tables are written to the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from matinee.runtime import scratch
from matinee.sources import store as store_module
from matinee.sources.store import Store
from tests.support import assert_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def test_writes_are_visible_only_after_commit_and_old_versions_are_retained(
    spark, tmp_path
):
    writer = Store(spark, tmp_path)
    writer.replace("a", make_key_value_df(spark, (1, "old")))
    writer.commit()
    writer.replace("a", make_key_value_df(spark, (2, "new")))
    writer.append("b", make_key_value_df(spark, (3, "more")))

    reader = Store(spark, tmp_path)
    assert "b" not in reader
    assert_rows(reader.read("a"), [(1, "old")])

    writer.commit()
    assert_rows(Store(spark, tmp_path).read("a"), [(2, "new")])
    assert_rows(Store(spark, tmp_path).read("b"), [(3, "more")])
    assert_rows(Store(spark, tmp_path, version=1).read("a"), [(1, "old")])


def test_upserts_replace_all_rows_of_a_key_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 3)
    store, expected = Store(spark, tmp_path), {}
    for update in [{1: "ab", 2: "c"}, {1: "d", 3: "ef"}, {3: "g"}, {}, {2: "hh"}]:
        store.upsert(
            "t",
            make_key_value_df(
                spark, *[(key, value) for key in update for value in update[key]]
            ),
            ["key"],
        )
        expected |= update
        assert_rows(
            store.read("t"),
            [(key, value) for key in expected for value in expected[key]],
        )
        assert not store.is_fragmented("t")


def test_small_upserts_are_compacted_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 3)
    store = Store(spark, tmp_path)
    large_df = store.append(
        "t", spark.range(100_000).selectExpr("int(id) AS key", "'m' AS value")
    )
    for update in [(1, "z"), (1, "p"), (2, "a"), (3, None), (-1, "a")]:
        store.upsert(
            "t", make_key_value_df(spark, update), ["key"], precedence=["value"]
        )
    assert_rows(
        store.read("t").filter("key < 4"),
        [(-1, "a"), (0, "m"), (1, "z"), (2, "m"), (3, "m")],
    )
    assert set(large_df.inputFiles()) <= set(store.read("t").inputFiles())


def test_small_appends_are_compacted_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 3)
    store = Store(spark, tmp_path)
    large_df = store.append("t", spark.range(100_000))
    for i in range(1, 7):
        store.append("t", spark.range(-i, 1 - i, numPartitions=1))
        assert not store.is_fragmented("t")
    assert_rows(store.read("t").filter("id < 1"), [(-i,) for i in range(7)])
    assert set(large_df.inputFiles()) <= set(store.read("t").inputFiles())


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("t", make_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="table 't' holds"):
        store.append("t", spark.range(1))


def test_store_opens_latest_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 20):
        store.commit()
        assert Store(spark, tmp_path).version == version


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'absent'"):
        Store(spark, tmp_path).read("absent")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = Path(scratch.checkpoint_folder(spark).removeprefix("file:"))
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_dfs = scratch.materialize_all(spark.range(1), spark.range(2))
        assert all(map(exists, scoped_dfs))
    assert not any(map(exists, scoped_dfs))
    assert exists(unscoped_df)


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(session)
