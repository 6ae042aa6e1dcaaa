"""Test substring deduplication against a brute-force count of all substrings."""

import hashlib
import random

import pytest

from matinee.llm import jobs, parcels, suffix_dedup
from matinee.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    find_repeated_spans,
)
from tests.support import assert_rows, collect_sorted_rows


def expected_rows(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, spans in zip(
        rows, texts, find_repeated_spans(texts, length)
    ):
        deduped = bytearray(text)
        for span in reversed(spans):
            del deduped[span["start"] : span["end"]]
        expected.append((doc_id, len(text), spans, bytes(deduped)))
    return expected


def test_job_matches_brute_force_reference(spark, small_dir):
    rows = collect_sorted_rows(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in expected_rows(rows, 200)
    ]
    assert_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_length_boundaries_character_runs_long_texts_and_edge_case_rows(spark):
    passages = [
        random.Random(size).randbytes(size).hex()[:size] for size in (199, 200, 201)
    ]
    long_text = generate_text(1, 45_000)
    text_to_split = generate_text(2, 45)
    texts = [
        *[
            f"{delimiter}{passage}{delimiter}"
            for passage in passages
            for delimiter in "<>"
        ],
        text_to_split,
        text_to_split[:140],
        text_to_split[140:],
        "z" * 200,
        "y" * 201,
        f"{generate_text(3, 60)}|{generate_text(3, 60)}",
        long_text,
        apply_random_edits(long_text, 0, 1500),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(4, 80)),
        (None, generate_text(4, 90)),
        (0, generate_text(5, 80)),
        *[(99, generate_text(6, 80))] * 2,
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)), expected_rows(rows, 200)
    )


@pytest.mark.parametrize(("length", "trigger_period"), [(200, 100), (24, 5)])
def test_hot_key_salting_and_fan_out_preserve_results(
    spark, monkeypatch, length, trigger_period
):
    monkeypatch.setattr(suffix_dedup, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(suffix_dedup, "HOT_BUCKET_SHARE", 0.01)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    shared_text = generate_text(1, 40)[:178]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 12)} {shared_text} {generate_text(doc_id % 140 + 1000, 12)}",
        )
        for doc_id in range(150)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length=length, trigger_period=trigger_period
    )
    assert_rows(result_df, expected_rows(rows, length))


def test_empty_table(spark):
    assert collect_sorted_rows(remove_duplicate_substrings(documents(spark, []))) == []
