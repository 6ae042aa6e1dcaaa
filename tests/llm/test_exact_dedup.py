"""Tests for exact deduplication."""

from matinee.llm import jobs, jobs_sql
from matinee.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import assert_no_python_udfs_or_cross_joins, documents
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows

LONG_TEXT = "x" * 300_000
ROWS = [
    (1, "same"),
    (2, "same"),
    (None, "same"),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "a"),
    (10, "twice"),
    (10, "twice"),
    (10, "one id, another text"),
    (None, "no id"),
]


def test_job_matches_sql(spark, medium_dir):
    result = jobs.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result, jobs_sql.EXACT_DUPLICATES, medium_dir)
    assert_no_python_udfs_or_cross_joins(result)


def test_duplicates_must_match_on_length_prefix_and_suffix(spark):
    duplicates = [
        (1, 2, 3),
        (2, 2, 3),
        (None, 2, 3),
        (5, 6, 2),
        (6, 6, 2),
        (7, 9, 2),
        (9, 9, 2),
        (10, 10, 2),
        (10, 10, 2),
    ]
    uniques = [(doc_id, doc_id, 1) for doc_id in (3, 4, 8, 10, None)]
    assert_rows(
        find_exact_duplicates(documents(spark, ROWS)),
        [(*row, row[0] == row[1]) for row in duplicates + uniques],
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        set(ROWS) - {ROWS[0], ROWS[2], ROWS[5], ROWS[7]},
    )


def test_empty_table(spark):
    assert collect_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []
