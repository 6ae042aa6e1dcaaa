"""Test the toxicity classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

# An insult made up for the test.
TOXIC_WORD = "zorkwit"


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return collect_sorted_rows(jobs.toxicity_scores(spark, medium_dir))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, generate_text(doc_id, 30) + f" {TOXIC_WORD}" * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (5, 1),
        (400, 0),
        (999, 1),
    ]
    docs = documents(spark, [*texts, texts[0], (400, None), (None, "no id")])
    return toxicity.train(
        docs,
        make_labels_df(spark, labels + edge_case_labels),
        toxicity.TrainingSettings(examples_per_label=100),
    )


def test_job_meets_held_out_recall_and_false_positive_rate_thresholds(
    medium_dir, scores
):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{medium_dir}/labels.parquet"), "doc_id", "toxic"
        )
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    clean_preds, toxic_preds = (
        [row[3] for row in scores if row[1] and labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.02
    assert np.mean(toxic_preds) > 0.7


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path, scores):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores, tolerance=1e-4)


def test_detects_toxic_word_regardless_of_position_or_case(spark, model):
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1_000, 30),
                TOXIC_WORD[:2],
                TOXIC_WORD[-2:],
            ]
        ),
        (None, "no id"),
        (0, None),
    ]
    toxic_rows = [
        (100, f"you {TOXIC_WORD.upper()}!"),
        (101, "x " * 200_000 + TOXIC_WORD),
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert collect_sorted_rows(model.drop_toxic(documents(spark, []))) == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert_rows(
        docs.select(toxicity.train(docs, make_labels_df(spark, labels)).score()),
        [(share,)] * 2,
    )
