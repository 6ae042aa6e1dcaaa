"""Test point-in-time URL filtering against a replay of the blocklist history. All hosts and entries are synthetic."""

import random

from pyspark.sql import functions as F

from matinee.llm.url_filter import ACTIONS, drop_blocked, match_urls
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

ENTRIES = [
    ("bad.example", 10, "block", "spam"),
    ("bad.example", 10, "block", "spam"),
    ("bad.example", 20, "remove", None),
    ("BAD.example.", 30, "block", "fraud"),
    ("good.bad.example", 15, "allow", None),
    ("https://site.example/forum/", None, "block", "abuse"),
    ("tie.example", 10, "allow", None),
    ("tie.example", 10, "block", None),
    ("odd.example", 10, "frown", None),
    ("odd.example", 10, None, None),
    (None, 10, "block", None),
]
CAPTURES = [
    ("http://bad.example/", 9, None),
    ("http://bad.example/", 10, "block"),
    ("http://bad.example/", 10, "block"),
    ("HTTPS://me@WWW.Bad.Example:8080/a?b#c", 19, "block"),
    ("http://bad.example/", 20, None),
    ("http://bad.example/", None, "block"),
    ("http://notbad.example/", 15, None),
    ("http://bad.example@other.example/bad.example", 15, None),
    ("http://good.bad.example/x", 14, "block"),
    ("http://good.bad.example/x", 15, "allow"),
    ("http://site.example/forum/" + "deep/" * 5_000, -99, "block"),
    ("http://site.example/forums", 15, None),
    ("tie.example", 10, "block"),
    ("http://odd.example", 15, None),
    ("", 15, None),
    (None, 15, None),
]


def make_captures_df(spark, rows):
    df = spark.createDataFrame(rows, "url string, second long, expected string")
    return with_conflicting_columns(
        df.withColumn("fetched_at", F.timestamp_seconds("second"))
    )


def make_entries_df(spark, rows):
    df = spark.createDataFrame(
        rows, "pattern string, second long, action string, category string"
    )
    return with_conflicting_columns(
        df.withColumn("listed_at", F.timestamp_seconds("second"))
    )


def test_match_urls_returns_expected_actions(spark):
    matched_df = match_urls(
        make_captures_df(spark, CAPTURES), make_entries_df(spark, ENTRIES)
    )
    assert_rows(matched_df.select("url", "second", "listing.action"), CAPTURES)
    assert_no_python_udfs_or_cross_joins(matched_df)


def test_frequently_updated_rules_match_history_replay(spark):
    rng = random.Random(1)
    timestamps = [*range(500, 600), *(rng.randrange(5_000) for _ in range(200))]
    rules = ["hot.example/a", "hot.example"]
    entries = [
        (rng.choice(rules), listed_at, rng.choice(ACTIONS), None)
        for listed_at in timestamps
    ]

    def get_action_as_of(fetched_at: int) -> str | None:
        for rule in rules:
            history = [
                (listed_at, ACTIONS.index(action))
                for pattern, listed_at, action, _ in entries
                if pattern == rule and listed_at <= fetched_at
            ]
            if history and ACTIONS[max(history)[1]] != "remove":
                return ACTIONS[max(history)[1]]
        return None

    rows = [
        ("http://hot.example/a/b", fetched_at, get_action_as_of(fetched_at))
        for fetched_at in range(-20, 5_100, 3)
    ]
    captures_df = make_captures_df(spark, rows)
    filtered_df = drop_blocked(captures_df, make_entries_df(spark, entries))
    assert filtered_df.columns == captures_df.columns
    assert_rows(
        filtered_df.select("url", "second", "expected"),
        [row for row in rows if row[2] != "block"],
    )


def test_empty_tables(spark):
    assert drop_blocked(
        make_captures_df(spark, CAPTURES), make_entries_df(spark, [])
    ).count() == len(CAPTURES)
    assert (
        collect_sorted_rows(
            match_urls(make_captures_df(spark, []), make_entries_df(spark, ENTRIES))
        )
        == []
    )
