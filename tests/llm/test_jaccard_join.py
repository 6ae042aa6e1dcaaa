"""Tests for near-duplicate detection against a brute-force, all-pairs reference."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import jaccard_join, jobs
from matinee.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from matinee.llm.shingles import SimilaritySettings, parity_sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    apply_random_edits,
    generate_text,
    compute_shingles,
)
from tests.support import assert_rows, collect_sorted_rows


def expected_rows(
    texts: dict[int, str | None], n_words: int, threshold: str
) -> list[tuple]:
    labels = find_components(texts, n_words, threshold)
    return [
        (doc_id, len(compute_shingles(text, n_words)), labels[doc_id])
        for doc_id, text in texts.items()
    ]


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        collect_sorted_rows(
            jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    assert_rows(jobs.near_duplicates(spark, small_dir), expected_rows(texts, 4, "0.85"))


def test_dense_clusters_chains_and_borderline_pairs_across_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 40_000)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 30_000)
    texts = [
        *[apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(120)],
        *[apply_random_edits(base_text, 0, 3)] * 30,
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)],
        *[
            f"{generate_text(4, 100)} {generate_text(100 + n_extra, n_extra)}"
            for n_extra in range(1, 30)
        ],
        *[
            generate_text(200 + size, size * 85 // 100 + 3 - shortfall)
            for size, shortfall in [(20, 0), (40, 1)]
        ],
        *[
            generate_text(200 + size, size + 3).upper().replace("É", "é")
            for size in (20, 40)
        ],
        long_text,
        apply_random_edits(long_text, 1, 550),
        apply_random_edits(long_text, 2, 750),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = {i * 7919 % 1009 - 500: text for i, text in enumerate(texts)}
    result = find_near_duplicates(
        documents(spark, texts_by_id.items()), SimilaritySettings(4, 0.85)
    )
    assert_rows(result, expected_rows(texts_by_id, 4, "0.85"))


def test_deduplication_keeps_smallest_id_and_unmatchable_rows(spark):
    text = generate_text(1, 200)
    retained_rows = [
        (1, text),
        (None, text),
        (3, generate_text(2, 200)),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            (1, text),
            (2, apply_random_edits(text, 0, 2)),
            (3, apply_random_edits(generate_text(2, 200), 0, 1)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [*retained_rows, (3, apply_random_edits(generate_text(2, 200), 0, 1))],
    )


def test_empty_table(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []


@settings(deadline=None)
@given(
    st.integers(1, 400),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from(["0.3", "0.8", "0.85", "1"]),
)
def test_sketches_and_blocking_keys_have_no_false_negatives(
    n_shared, n_left, n_right, threshold
):
    shared_words = [f"s{i}" for i in range(n_shared)]
    unique_words = [
        [f"{side}{i}" for i in range(n)] for side, n in (("l", n_left), ("r", n_right))
    ]
    texts = [" ".join(shared_words + words) for words in unique_words]
    similarity_settings = SimilaritySettings(1, float(threshold))
    hashes, offsets = similarity_settings.shingle_sets(pa.array(texts))
    left_sketch, right_sketch = (
        parity_sketch(doc_hashes, 4) for doc_hashes in np.split(hashes, offsets[1:-1])
    )
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= n_left + n_right

    if n_shared >= Fraction(threshold) * (n_shared + n_left + n_right):
        blocks = similarity_settings.block_keys(hashes, offsets).to_pandas()
        shared_blocks = blocks[blocks.duplicated("key", keep=False)]
        assert any(
            len(band) / 2 >= band.n_needed.max()
            for _, band in shared_blocks.groupby("band")
        )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        SimilaritySettings(5, 0)
