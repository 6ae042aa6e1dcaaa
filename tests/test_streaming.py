"""Tests that streams converge to the batch result regardless of arrival order, batch boundaries or crash timing."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from matinee.operators.factors import TrainingSet
from matinee.plans import ingest_sql, neighbors_sql, ratings_sql, streams, streams_sql
from matinee.sources.store import Store
from matinee.sources.tables import stream_table
from matinee.streaming.sink import build_store_writer
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    run_sql,
    write_tables,
    write_text,
)

STREAMS = {
    streams.stream_latest_ratings: ("ratings", ingest_sql.LATEST_RATINGS),
    streams.stream_user_means: ("ratings", ratings_sql.USER_MEANS),
    streams.stream_most_rated: ("ratings", ratings_sql.MOST_RATED_IDS),
    streams.stream_genre_activity: ("ratings", streams_sql.GENRE_ACTIVITY),
    streams.stream_user_tastes: ("ratings", neighbors_sql.USER_GENRE_COUNTS),
    streams.stream_recommend_neighbors: (
        "answers",
        neighbors_sql.NEIGHBOR_RECOMMENDATIONS,
    ),
    streams.stream_compare_movies: ("movie_pairs", streams_sql.SCORED_COMPARISONS),
}


class FileStreamSource:
    """A copy of the edge-case tables in which one table is streamed file by file."""

    def __init__(self, spark, root, table):
        self.spark = spark
        self.table = table
        self.store_dir = str(root / "store")
        static_tables = {
            name: rows for name, rows in odd_tables.TABLES.items() if name != table
        }
        self.folder = write_tables(root / "in", **static_tables)
        self.arrivals = Path(self.folder) / f"{table}.parquet"
        self.arrivals.mkdir()

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet",
        )

    def run(self, job, **options):
        return job(
            self.spark,
            self.folder,
            files_per_batch=1,
            store_dir=self.store_dir,
            **options,
        )


def run_with_commit_failure(run_stream, *, after_commit):
    """Call ``run_stream`` and fail its first micro-batch just before or just after the store commit."""
    original_commit = Store.commit

    def failing_commit(store):
        if after_commit:
            original_commit(store)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Store, "commit", failing_commit)
        run_stream()


@pytest.mark.parametrize("job", STREAMS)
def test_rows_are_processed_exactly_once_across_crashes_and_compaction(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("matinee.sources.store.MAX_PIECES", 1)
    table, reference_sql = STREAMS[job]
    rows = random.Random(8).sample(
        odd_tables.TABLES[table], len(odd_tables.TABLES[table])
    )
    source = FileStreamSource(spark, tmp_path, table)

    source.deliver(rows[0::3])
    assert_matches_sql(source.run(job), reference_sql, source.folder)
    source.deliver(rows[1::3])
    run_with_commit_failure(lambda: source.run(job), after_commit=False)
    run_with_commit_failure(lambda: source.run(job), after_commit=True)
    source.deliver(rows[2::3])
    assert_matches_sql(source.run(job), reference_sql, source.folder)


@pytest.mark.parametrize(
    "job", [*STREAMS, streams.stream_refresh_als, streams.stream_load_ratings]
)
def test_result_is_empty_before_any_file_arrives(spark, odd_dir, tmp_path, job):
    table, reference_sql = STREAMS.get(job, ("ratings", None))
    result_df = FileStreamSource(spark, tmp_path, table).run(job)
    assert result_df.isEmpty()
    assert (
        reference_sql is None
        or result_df.columns == run_sql(reference_sql, odd_dir).column_names
    )


def test_stateless_micro_batches_enable_aqe_for_skew_handling(spark, odd_dir, tmp_path):
    aqe_settings = []

    def record_aqe_setting(_, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    writer = build_store_writer(
        stream_table(spark, odd_dir, "ratings", files_per_batch=1),
        str(tmp_path),
        "probe",
        record_aqe_setting,
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert aqe_settings == ["true"]


def test_sequential_streams_can_share_store(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    source.deliver([(1, 2, 3.0)])
    assert_rows(source.run(streams.stream_user_means), [(1, 1, 3.0)])
    assert_rows(source.run(streams.stream_most_rated), [(1, 2, 1)])


def test_new_rating_can_retract_all_likes_for_user(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    source.deliver([(1, 2, 3.0), (2, 2, 3.0)])
    assert_rows(
        source.run(streams.stream_user_tastes), [(1, "Action", 1), (2, "Action", 1)]
    )
    source.deliver([(1, 99, 5.0)])
    assert_rows(source.run(streams.stream_user_tastes), [(2, "Action", 1)])
    source.deliver([(1, 99, 0.5)])
    assert_rows(
        source.run(streams.stream_user_tastes), [(1, "Action", 1), (2, "Action", 1)]
    )


def test_recommendations_are_deleted_when_taste_profile_becomes_empty(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "answers")
    source.deliver([(1, 100, 2, 3.0)])
    assert not source.run(streams.stream_recommend_neighbors).isEmpty()
    source.deliver([(2, 100, 99, 5.0)])
    assert_rows(source.run(streams.stream_recommend_neighbors), [])


def test_most_rated_counts_ratings_received_before_movie_enters_top_n(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    source.deliver([(1, 1, 3.0)] * 3 + [(1, 2, 3.0)] * 2)
    assert_rows(source.run(streams.stream_most_rated, n=1), [(1, 1, 3)])
    source.deliver([(1, 2, 3.0)] * 2)
    assert_rows(source.run(streams.stream_most_rated, n=1), [(1, 2, 4)])


def test_late_arriving_stale_ratings_are_ignored(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "ratings")
    latest_rating = (1, 1, 2.0, odd_tables.LATE)
    source.deliver([latest_rating])
    source.run(streams.stream_latest_ratings)
    for stale_rating in [
        (1, 1, 5.0, odd_tables.EARLY),
        (1, 1, 5.0, None),
        (1, 1, 1.0, odd_tables.LATE),
    ]:
        source.deliver([stale_rating])
    assert_rows(source.run(streams.stream_latest_ratings), [latest_rating])


def test_each_delivered_file_is_loaded_exactly_once(
    spark, odd_dir, odd_inbox, tmp_path
):
    inbox = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    first_delivery, *remaining_deliveries = sorted(
        Path(odd_inbox).iterdir(), reverse=True
    )

    def run_stream():
        return streams.stream_load_ratings(
            spark, str(inbox), files_per_batch=2, store_dir=store_dir
        )

    shutil.copytree(first_delivery, inbox / first_delivery.name)
    write_text(inbox / "notes" / "ratings.csv", "userId,movieId,rating", "1,1,1")
    assert_rows(run_stream(), [(5, 0, 0, None)])
    for delivery in remaining_deliveries:
        shutil.copytree(delivery, inbox / delivery.name)
    run_with_commit_failure(run_stream, after_commit=False)
    run_with_commit_failure(run_stream, after_commit=True)
    assert_matches_sql(run_stream(), streams_sql.DELIVERY_LOG, odd_dir)

    accepted_sql = (
        f"SELECT * EXCLUDE (accepted) FROM ({ingest_sql.LOADED_RATINGS}) WHERE accepted"
    )
    assert_matches_sql(Store(spark, store_dir).read("ratings"), accepted_sql, odd_dir)
    assert Store(spark, store_dir).read("ratings_quarantine").count() == sum(
        row.n_rejected for row in run_stream().collect()
    )
