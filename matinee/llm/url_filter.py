"""Point-in-time filtering of captured URLs against a blocklist and allowlist, as of each fetch time.

The list is a changelog of entries ``pattern, listed_at, action, category``. A pattern is a host with an
optional path, such as ``example.com/forum``; it matches subdomains and everything below the path.
The action is ``block``, ``allow`` or ``remove`` and is valid until the next entry for the same pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.frames import checkpoint_table
from matinee.runtime.scaling import skew_join

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

# Optional scheme and user, then the host, an optional port and the path.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

CHANGES_PER_PERIOD = 16
EARLIEST, LATEST = -(2**63), 2**63 - 1


def match_urls(
    captures: DataFrame, entries: DataFrame, *, output: str = "listing"
) -> DataFrame:
    """Add a struct column with the entry that matches each capture's ``url`` as of ``fetched_at``.

    The struct contains ``rule, action, category, valid_from, valid_to``, or is null if no entry was
    active. The longest host takes precedence, then the longest path. Hosts are case-insensitive;
    scheme, user, port, query and fragment are ignored. An entry's start time is inclusive.

    A null or hostless URL matches nothing, and a capture with a null timestamp uses the latest state
    of the list. Duplicate captures and all columns are preserved, except that an existing ``output``
    column is replaced. See ``validity_intervals`` for edge cases in entries; either table may be empty.
    """
    matched = _join_matching_rule(captures, entries)
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() != output.lower()
    ]
    return matched.select(*passthrough_cols, F.col("listing").alias(output))


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were not blocked at fetch time, preserving all columns."""
    return (
        _join_matching_rule(captures, entries)
        .filter("listing.action IS DISTINCT FROM 'block'")
        .select("row.*")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return one row per interval ``[since, until)`` in which a ``rule`` blocked or allowed URLs.

    Timestamps are in microseconds. Each rule's history is bucketed into periods of a few changes each,
    defined by ``first, last, width``, so that a frequently updated rule does not skew a task or join.

    An entry with a null timestamp has an unbounded start. One without a host or a known action is ignored.
    Timestamp ties go to the strictest action, then the greatest category, which also deduplicates entries.
    """
    labels, segments = _split_url("pattern")
    valid_entries = entries.select(
        _join_url_parts(labels, segments).alias("rule"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_segments"),
        _to_microseconds("listed_at", EARLIEST).alias("since"),
        F.struct(
            F.array_position(F.lit(ACTIONS), F.col("action")).alias("rank"),
            "action",
            "category",
        ).alias("entry"),
    ).filter("n_labels > 0 AND entry.rank > 0")
    changes = valid_entries.groupBy("rule", "n_labels", "n_segments", "since").agg(
        F.max("entry").alias("entry")
    )

    change_ts = F.nullif("since", F.lit(EARLIEST))
    first_ts = F.coalesce(F.min(change_ts), F.lit(0))
    last_ts = F.coalesce(F.max(change_ts), F.lit(0))
    width = (
        F.floor((last_ts - first_ts) / F.ceil(F.count("*") / CHANGES_PER_PERIOD)) + 1
    )
    period_specs = changes.groupBy("rule").agg(
        first_ts.alias("first"), last_ts.alias("last"), width.alias("width")
    )
    bucketed = checkpoint_table(
        skew_join(changes, period_specs, "rule").withColumn(
            "period", _period_index(F.col("since"))
        )
    )

    first_changes = bucketed.groupBy("rule", "period").agg(
        F.min("since").alias("opening")
    )
    next_period_ts = F.lead("opening", 1, LATEST).over(
        Window.partitionBy("rule").orderBy("period")
    )
    next_change_ts = F.lead("since").over(
        Window.partitionBy("rule", "period").orderBy("since")
    )
    return (
        bucketed.join(
            first_changes.select(
                "rule", "period", next_period_ts.alias("next_opening")
            ),
            ["rule", "period"],
        )
        .select(
            "*",
            "entry.action",
            "entry.category",
            F.coalesce(next_change_ts, "next_opening").alias("until"),
        )
        .filter("action != 'remove'")
        .drop("period", "entry", "next_opening")
    )


def _join_matching_rule(captures: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = checkpoint_table(validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()

    # A capture's scope is its URL truncated to the maximum host and path depth of any rule.
    labels, segments = _split_url("url")
    scope = _join_url_parts(
        _take_last(labels, F.lit(max_labels or 0)),
        F.slice(segments, 1, max_segments or 0),
    )
    keyed_captures = captures.select(
        F.struct("*").alias("row"),
        scope.alias("scope"),
        _to_microseconds("fetched_at", LATEST - 1).alias("instant"),
    )
    lookup_keys = checkpoint_table(keyed_captures.select("scope", "instant").distinct())

    labels, segments = _split_url("scope")
    candidate_rules = (
        lookup_keys.select("scope")
        .distinct()
        .filter(F.size(labels) > 0)
        .withColumn("n_labels", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .select(
            "scope",
            _join_url_parts(
                _take_last(labels, F.col("n_labels")),
                F.slice(segments, 1, "n_segments"),
            ).alias("rule"),
        )
    )
    rules = skew_join(
        candidate_rules,
        intervals.select("rule", "first", "last", "width").distinct(),
        "rule",
    )
    period = _period_index(F.col("instant")).alias("period")
    probes = skew_join(lookup_keys, rules, "scope").select(
        "scope", "instant", "rule", period
    )
    periods = F.sequence(
        _period_index(F.col("since")), _period_index(F.col("until") - 1)
    )
    candidate_intervals = skew_join(
        probes, intervals.withColumn("period", F.explode(periods)), ["rule", "period"]
    )

    listing = F.struct(
        "rule",
        "action",
        "category",
        F.timestamp_micros(F.nullif("since", F.lit(EARLIEST))).alias("valid_from"),
        F.timestamp_micros(F.nullif("until", F.lit(LATEST))).alias("valid_to"),
    )
    best_matches = (
        candidate_intervals.filter("since <= instant AND instant < until")
        .groupBy("scope", "instant")
        .agg(F.max_by(listing, F.struct("n_labels", "n_segments")).alias("listing"))
    )
    return skew_join(keyed_captures, best_matches, ["scope", "instant"], "left")


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host = F.lower(F.regexp_extract(url_col, URL_PATTERN, 1))
    path = F.regexp_extract(url_col, URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _join_url_parts(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _take_last(values: Column, n: Column) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def _to_microseconds(timestamp_col: str, default: int) -> Column:
    return F.coalesce(
        F.unix_micros(F.col(timestamp_col).cast("timestamp")), F.lit(default)
    )


def _period_index(timestamp: Column) -> Column:
    return F.floor(
        (F.least(F.greatest(timestamp, "first"), "last") - F.col("first"))
        / F.col("width")
    )
