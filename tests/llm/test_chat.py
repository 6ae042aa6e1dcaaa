"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import random
from itertools import batched

from pyspark.sql import functions as F

from matinee.llm import chat, jobs
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

FRAGMENTS = [
    "<",
    "|",
    "!",
    "n",
    "\n",
    "🙂",
    " ",
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "<|n",
    "<|!",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_assistant_spans(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "🙂<|im_end|>"),
        (1, 1, "assistant", "aa"),
        (1, 3, "user", None),
    ]
    formatted = (
        "<|im_start|>user\n🙂<|!im_end|><|im_end|>\n"
        "<|im_start|>assistant\naa<|im_sep|>b<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    spans = [
        {"start": formatted.index("aa"), "length": 2},
        {"start": formatted.index("b"), "length": 1},
    ]
    assert_rows(
        chat.format_chats(make_turns_df(spark, rows)), [(1, 0, 0, formatted, spans)]
    )


def test_adversarial_malformed_and_long_conversations_round_trip(spark):
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))

    turn_counts = {
        None: 3,
        100: 2_500,
        **{conv_id: rng.randint(1, 9) for conv_id in range(60)},
    }
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            random_text() or None,
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in [*range(n_turns), rng.choice([None, 0])]
    ]
    rows += [rows[0], (200, 0, "assistant", "long " * 100_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    audit = jobs.audit_chats(make_turns_df(spark, rng.sample(rows, len(rows))))
    assert_rows(audit.drop("formatted_chars"), expected)
    assert_no_python_udfs_or_cross_joins(audit)


def test_splits_long_conversation_into_segments(spark):
    turns = make_turns_df(spark, [(1, turn, "user", "x") for turn in range(10)])
    segments = chat.format_chats(turns, turns_per_segment=4)
    assert_rows(
        segments.select("segment", F.size(chat.read_turns(F.col("formatted")))),
        [(0, 4), (1, 4), (2, 2)],
    )


def test_limits_turns_per_row_with_null_or_duplicate_keys(spark):
    messages = [("assistant", f"reply {i:02d}") for i in range(30)] + [
        ("user", "again")
    ] * 21
    cases = [(None, 0, 0), (1, None, None), (1, 5, 1)]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, turn, _ in cases
        for role, text in reversed(messages)
    ]
    parts = chat.format_chats(
        make_turns_df(spark, [*rows, (1, 0, "user", "hello")]), turns_per_segment=4
    )
    expected = [
        (conv_id, segment, part, [text for _, text in chunk])
        for conv_id, _, segment in cases
        for part, chunk in enumerate(batched(messages, 4))
    ]
    parsed = parts.select(
        "conv_id",
        "segment",
        "part",
        chat.read_turns(F.col("formatted"))["text"].alias("texts"),
    )
    assert_rows(parsed, [*expected, (1, 0, 0, ["hello"])])


def test_empty_table(spark):
    assert collect_sorted_rows(jobs.audit_chats(make_turns_df(spark, []))) == []
