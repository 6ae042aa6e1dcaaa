"""Tests for file ingestion and for repeated or interrupted loads and merges. Malformed lines are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from matinee.plans import catalog
from matinee.sources import tables
from matinee.sources.inference import read_csv
from matinee.sources.lines import read_deliveries, read_lines
from matinee.sources.store import Store
from tests import odd_tables
from tests.support import assert_rows, collect_sorted_rows, settings, write_text


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        write_text(tmp_path / name, *map(str, range(1, 3_001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert Counter(lines) == {(line_no, str(line_no)): 2 for line_no in range(1, 3_001)}


NUMBERS = range(1, 1_501)
READERS = {
    read_csv: ("n", "{0}", lambda n: (n,)),
    tables.read_ratings: (
        "userId,movieId,rating",
        "{0},1,2",
        lambda n: (n, 1, 2.0, None),
    ),
    tables.read_movies: ("id,title,genres", "{0},T,G", lambda n: (n, "T", "G")),
    tables.read_links: ("id,number", "{0},7", lambda n: (n, "7")),
    tables.read_genome_scores: (
        "movie,tag,relevance",
        "{0},1,0.5",
        lambda n: (n, 1, 0.5),
    ),
    tables.read_crew: (
        "key\tdirectors\twriters",
        "tt{0}\ta\tb",
        lambda n: (f"tt{n}", "a", "b"),
    ),
    read_deliveries: ("0", "{0}", lambda n: (7, "file.csv", n + 1, str(n))),
}


@pytest.mark.parametrize("reader", READERS)
def test_no_rows_are_lost_when_split_size_changes_after_read(spark, tmp_path, reader):
    header, line_template, make_expected_row = READERS[reader]
    path = write_text(
        tmp_path / "7" / "file.csv", header, *map(line_template.format, NUMBERS)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = (
            reader(spark, str(tmp_path)).filter("line_no > 1")
            if reader is read_deliveries
            else reader(spark, path)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3100"}):
        assert_rows(df, map(make_expected_row, NUMBERS))


def test_unparseable_answer_rating_is_read_as_null(spark, tmp_path):
    path = write_text(tmp_path / "answers.csv", "movie_id,rating", "1,n/a", "2,4")
    assert collect_sorted_rows(
        tables.read_file(spark, path, "answers"), "movie_id", "rating"
    ) == [(1, None), (2, 4.0)]


def test_each_ratings_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "a.csv", "\ufeffuserId,movieId,rating\r", "1,2,3\r")
    write_text(
        tmp_path / "b.csv",
        "rating,note,movieId,userId",
        '4.5,"x, y",9000000001,5',
        "bad,line",
    )
    assert_rows(
        tables.read_ratings(spark, str(tmp_path)),
        [(1, 2, 3.0, None), (5, 9000000001, 4.5, None)],
    )

    write_text(tmp_path / "c.csv", "userId,movieId,score", "1,2,3")
    with pytest.raises(SparkRuntimeException, match="c.csv lacks a needed column"):
        tables.read_ratings(spark, str(tmp_path)).collect()


def test_deduplication_keeps_last_record_per_key(spark, tmp_path):
    movies_path = write_text(tmp_path / "m.csv", "id,title,genres", "1,Old,A", "1,New,")
    assert_rows(tables.read_movies(spark, movies_path), [(1, "New", None)])
    scores_path = write_text(
        tmp_path / "g.csv", "movie,tag,relevance", "1,2,0.9", "1,2,0.1", "1,3,2e-1"
    )
    assert_rows(
        tables.read_genome_scores(spark, scores_path), [(1, 2, 0.1), (1, 3, 0.2)]
    )


def test_read_csv_infers_schema(spark, tmp_path):
    lines = [
        "small,large,real,text,none",
        '1,3000000000,1,"a, ""b""",',
        "-2,1,2.5E-1,7",
        '3,"broken',
    ]
    df = read_csv(spark, write_text(tmp_path / "any.csv", *lines))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(df, [(1, 3000000000, 1.0, 'a, "b"', None), (-2, 1, 0.25, "7", None)])

    write_text(tmp_path / "other.csv", "different", "1")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_errors_report_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crew.parquet, crew.tsv, data.tsv"):
        tables.read_table(spark, str(tmp_path), "crew")
    with pytest.raises(ValueError, match="movie_b"):
        tables.read_file(
            spark,
            write_text(tmp_path / "pairs.csv", "movie_a,other", "1,2"),
            "movie_pairs",
        )
    spark.createDataFrame(
        [(1, 2, 3.0)], ["userId", "movie_id", "rating"]
    ).write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(ValueError, match="lacks the columns user_id$"):
        tables.check_columns(spark, str(tmp_path))


def test_rebuilding_features_overwrites_stored_table(
    spark, odd_dir, small_dir, store_dir
):
    catalog.movie_features(spark, small_dir, store_dir=store_dir)
    catalog.movie_features(spark, odd_dir, store_dir=store_dir)
    stored_df = Store(spark, store_dir).read("movie_features")
    assert_rows(
        stored_df.select("movie_id"),
        [(1,), (2,), (3,), (4,), (6,), (odd_tables.LARGE_ID,)],
    )
