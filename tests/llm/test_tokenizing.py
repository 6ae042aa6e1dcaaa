"""Test BPE encoding and token files against the Hugging Face tokenizers library."""

import hashlib
import random
import string
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import bpe, jobs, pieces, token_files
from matinee.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows

ROWS = [
    (None, "no id"),
    *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
    (50, "twice"),
    (50, "twice"),
]
FRAGMENTS = [
    "a",
    "Z",
    "1",
    " ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "é",
    "́",
    " ",
    " ",
    "<",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=5,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(pieces.read_tokenizer(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(pieces.read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def sample_texts(spark, small_dir):
    return sorted(
        collect_sorted_rows(
            jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_bpe_matches_reference_on_arbitrary_text(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_piecewise_word_tokenization_matches_full_text_encoding(texts):
    def encode_pieces(batch: list[str]) -> pa.ListArray:
        return pa.array(
            [reference_token_ids(WORD_TOKENIZER, piece) for piece in batch],
            pa.list_(pa.int32()),
        )

    ids = pieces.PieceEncoder(encode_pieces, ["<|endoftext|>"]).encode(
        pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [
        reference_token_ids(WORD_TOKENIZER, text) for text in texts
    ]


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.digits, "ACGT", "a", "的一是不了人"]
)
def test_bpe_matches_reference_on_very_long_word(codec, letters):
    word = "".join(random.Random(1).choices(letters, k=50_000))
    assert codec.encode(pa.array([word])).to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, word)
    ]


def test_full_cache_does_not_change_token_ids(codec, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 2_000)
    for seed in (1, 2, 1, 3, 2):
        assert codec.encode(pa.array([generate_text(seed, 200)])).to_pylist() == [
            reference_token_ids(BYTE_TOKENIZER, generate_text(seed, 200))
        ]


def test_round_trip_job(spark, small_dir, sample_texts):
    encoded = [
        (doc_id, text, reference_token_ids(BYTE_TOKENIZER, text))
        for doc_id, text in sample_texts
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(jobs.bpe_round_trip(spark, small_dir), expected)


def test_encodes_and_decodes_edge_case_rows(spark):
    encoded_df = bpe.encode(documents(spark, ROWS).coalesce(2), BYTE_TOKENIZER)
    assert_rows(
        encoded_df,
        [(doc_id, reference_token_ids(BYTE_TOKENIZER, text)) for doc_id, text in ROWS],
    )
    assert_rows(
        bpe.decode(encoded_df, BYTE_TOKENIZER),
        [(doc_id, text or "") for doc_id, text in ROWS],
    )
    assert collect_sorted_rows(bpe.encode(documents(spark, []), BYTE_TOKENIZER)) == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    truncated_ids = reference_token_ids(BYTE_TOKENIZER, "a🙂")[:-1]
    rows = [(1, None), (2, [64, None, -5, 99_999, 65]), (3, truncated_ids)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    assert_rows(
        bpe.decode(encoded_df, BYTE_TOKENIZER),
        [(1, ""), (2, "ab"), (3, library(BYTE_TOKENIZER).decode(truncated_ids))],
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), WORD_TOKENIZER)


def test_token_file_job(spark, small_dir, sample_texts):
    ids = [
        np.array([*reference_token_ids(WORD_TOKENIZER, text), 2], "<u4")
        for _, text in sample_texts
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(dict(sample_texts), offsets, map(len, ids), map(zlib.crc32, ids))
    assert_rows(jobs.token_file_index(spark, small_dir), expected)


def test_token_files_store_padded_memory_mappable_sequences(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "TEXT_BYTES", 40)
    output_dir = str(tmp_path / "token files")
    docs = documents(spark, reversed(ROWS))
    token_files.write_token_files(
        docs,
        output_dir,
        BYTE_TOKENIZER,
        end_id=70_000,
        sequence_length=16,
        tokens_per_file=60,
    )
    (tmp_path / "token files" / "tokens-of-a-failed-task.arrows").write_bytes(
        b"made-up broken file"
    )

    ids = [[*reference_token_ids(BYTE_TOKENIZER, text), 70_000] for _, text in ROWS]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(ROWS, offsets, ids)
    ]
    assert_rows(token_files.read_token_files(spark, output_dir), expected)

    sequences = token_files.TokenSequences(output_dir)
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 2
    assert all(
        len(tokens) == len(mask) == 16 and not tokens.flags.owndata
        for tokens, mask in sequences
    )
    assert [
        token for tokens, mask in sequences for token in tokens[mask.to_pylist()]
    ] == sum(ids, [])
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, output_dir, BYTE_TOKENIZER, end_id=2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", WORD_TOKENIZER, end_id=2
    )
    assert (
        collect_sorted_rows(token_files.read_token_files(spark, f"{tmp_path}/tokens"))
        == []
    )
    assert len(token_files.TokenSequences(f"{tmp_path}/tokens")) == 0
