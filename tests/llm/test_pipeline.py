"""End-to-end tests for the corpus pipeline, from raw documents to token IDs."""

import hashlib
from collections import Counter

import corpus_pipeline
from matinee.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_pipeline_applies_every_stage_to_sample_and_edge_case_rows(
    spark, small_dir, tmp_path, monkeypatch
):
    edge_case_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 1_000),
            (None, "no id"),
            *[(2_000, "twice", "src1")] * 2,
        ],
    )
    raw_df = with_conflicting_columns(
        jobs.read_table(spark, small_dir, "documents")
    ).unionByName(edge_case_df, allowMissingColumns=True)
    raw_df.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")
    stage_inputs = []

    def with_input_capture(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == raw_df.dtypes
            stage_inputs.append(Counter(collect_sorted_rows(docs, "doc_id", "text")))
            return stage(spark, docs, sf_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
    )
    all_docs, non_toxic, exact_deduped, fuzzy_deduped, resampled = stage_inputs

    labels = dict(
        collect_sorted_rows(
            jobs.read_table(spark, small_dir, "labels"), "doc_id", "toxic"
        )
    )
    assert non_toxic < all_docs and all(
        labels.get(doc_id) != 0 for doc_id, _ in all_docs - non_toxic
    )
    assert exact_deduped < non_toxic and exact_deduped.total() == len(
        {text or "" for _, text in non_toxic}
    )
    components = find_components(
        {doc_id: text for doc_id, text in exact_deduped if doc_id is not None}, 5, "0.8"
    )
    assert fuzzy_deduped < exact_deduped and {
        doc_id for doc_id, _ in fuzzy_deduped
    } == {None, *components.values()}
    assert set(resampled) < set(fuzzy_deduped) and 1 < max(resampled.values()) <= 3
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in resampled.elements()
    ]
    assert Counter(encoded) == Counter(digests)


def test_every_stage_handles_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert collect_sorted_rows(stage(spark, documents(spark, []), small_dir)) == []
