"""Format conversations for training, with a loss mask, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive
turns with the same role are merged into one message, separated by ``<|im_sep|>``. Every ``<|`` in a text or
role is escaped as ``<|!``, so content cannot be mistaken for a control token and formatting is reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.once import evaluate_once
from matinee.llm.frames import checkpoint_table, add_exclusive_prefix_sum
from matinee.runtime.scaling import skew_join, number_duplicates

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
OPENER = "<|"
ESCAPED_OPENER = "<|!"
ESCAPED_LINE_END = "<|n"

SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"
TURN_ORDER = ("turn", "role", "text")
TURNS_PER_SEGMENT = 1024


def format_chats(
    turns: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, segment, part, formatted, loss_spans``.

    Each conversation produces one row unless its turn numbers reach ``turns_per_segment``, in which case it
    is split into segments that are formatted in parallel. If null or duplicate turn numbers put more turns
    than that in one segment, the segment is split into parts. ``loss_spans`` holds the start and length,
    in code points, of each text from ``trained_roles``, excluding markup.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers sort last,
    ties are ordered by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` are
    grouped into one conversation. Other columns are ignored, and empty input yields no rows.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER)))
    grouped = (
        _assign_parts(turns, turns_per_segment)
        .groupBy("place", "part")
        .agg(sorted_turns.alias("turns"))
    )
    return (
        grouped.select("place", "part", evaluate_once(F.col("turns")).alias("turns"))
        .select(
            "place",
            "part",
            evaluate_once(_merge_adjacent_turns(F.col("turns"))).alias("messages"),
        )
        .select(
            "place",
            "part",
            evaluate_once(_pieces(F.col("messages"), trained_roles)).alias("pieces"),
        )
        .select(
            "place.*",
            "part",
            F.array_join("pieces.text", "").alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original turns, as an array of ``role, text`` structs."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = _unescape(
            F.replace(
                F.substr(header, F.lit(len(START) + 1)),
                F.lit(ESCAPED_LINE_END),
                F.lit("\n"),
            )
        )
        texts = _split(F.substr(message, F.length(header) + 2), SEPARATOR)
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(F.array_remove(_split(formatted, END), ""), parse_message)
    )


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by ``loss_spans``."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``place`` (a ``conv_id, segment`` struct) and a ``part`` of at most ``max_turns`` turns.

    Only turns in oversized segments are ranked. They are range-partitioned so no task receives an entire segment.
    """
    segment_key = F.struct(
        "conv_id", F.expr(f"turn DIV {max_turns:d}").alias("segment")
    ).alias("place")
    df = turns.select(
        segment_key,
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    hot_keys = checkpoint_table(
        df.groupBy("place").count().filter(F.col("count") > max_turns).select("place")
    )
    unsplit = skew_join(df, hot_keys, "place", "left_anti").withColumn("part", F.lit(0))

    sort_cols = [*TURN_ORDER, "copy_no"]
    skewed = number_duplicates(
        skew_join(df, hot_keys, "place", "left_semi")
    ).repartitionByRange("place", *sort_cols)
    ranked = add_exclusive_prefix_sum(
        checkpoint_table(skewed.withColumn("stripe", F.spark_partition_id())),
        "place",
        sort_cols,
        F.lit(1),
        "rank",
    )
    return unsplit.unionByName(
        ranked.select(*df.columns, F.expr(f"rank DIV {max_turns:d}").alias("part"))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into an array of ``role, texts`` structs."""

    def append_boundary(bounds: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index)["role"].eqNullSafe(
            F.get(turns, index - 1)["role"]
        )
        return F.when(is_same_role, bounds).otherwise(F.array_append(bounds, index))

    def merge_runs(bounds: Column) -> Column:
        def build_message(start: Column, end: Column) -> Column:
            texts = F.slice(turns, start + 1, end - start)["text"]
            return F.struct(
                F.get(turns, start)["role"].alias("role"), texts.alias("texts")
            )

        n_messages = F.size(bounds) - 1
        return F.zip_with(
            F.slice(bounds, 1, n_messages),
            F.slice(bounds, 2, n_messages),
            build_message,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(turns)),
        F.array(F.lit(0)),
        append_boundary,
        merge_runs,
    )


def _pieces(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Render messages as an ordered array of ``text, is_trained`` structs holding markup and escaped text."""

    def to_piece(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_message(msg: Column) -> Column:
        role = F.replace(_escape(msg["role"]), F.lit("\n"), F.lit(ESCAPED_LINE_END))

        def render_turn(text: Column, index: Column) -> Column:
            prefix = F.when(
                index == 0, F.concat(F.lit(START), role, F.lit("\n"))
            ).otherwise(SEPARATOR)
            return F.array(
                to_piece(prefix, F.lit(False)),
                to_piece(_escape(text), msg["role"].isin(*trained_roles)),
            )

        return F.concat(
            F.flatten(F.transform(msg["texts"], render_turn)),
            F.array(to_piece(F.lit(END), F.lit(False))),
        )

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(pieces: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"]).cast("bigint")
        span = F.struct(acc["offset"].alias("start"), length.alias("length"))
        spans = F.when(
            piece["is_trained"], F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"])
        return make_state(acc["offset"] + length, spans)

    return F.aggregate(
        pieces,
        make_state(F.lit(0).cast("bigint"), F.array().cast(SPANS_SCHEMA)),
        update_state,
    )["spans"]


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit(OPENER), F.lit(ESCAPED_OPENER))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED_OPENER), F.lit(OPENER))


def _split(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
