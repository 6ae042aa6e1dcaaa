"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy."""

import json
import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from matinee.llm import pieces
from matinee.llm.arrays import (
    to_binary_array,
    split_by_text_size,
    split_by_weight,
    find_sorted_indices,
    to_list_array,
    lengths_to_offsets,
    run_bounds,
    get_text_buffers,
)
from matinee.llm.frames import cache_per_worker, use_small_batches, valid_utf8_text

PIECES_PER_BATCH = 20_000
IDS_PER_BATCH = 256 << 10


def encode(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Encode each row with the byte-level BPE in a ``tokenizers`` JSON file and return ``doc_id, ids``.

    No special tokens are added, but any that appear literally in the text map to their ids. There is no
    truncation or padding. ``with_decoded`` adds a ``decoded`` column with the round-tripped text.

    Null or empty text yields no token ids, and long texts are encoded in full. Among equal pairs, the leftmost
    merges first. ``doc_id`` may be null or duplicated. Other columns are ignored, and empty input yields no rows.
    """
    get_codec = _make_codec_loader(docs, tokenizer_path)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, pieces.TEXT_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )
            for chunk in _split_by_token_count(encoded):
                yield (
                    chunk.append_column("decoded", get_codec().decode(chunk["ids"]))
                    if with_decoded
                    else chunk
                )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    ).mapInArrow(encode_texts, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``, keeping special tokens in the output.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _make_codec_loader(encoded, tokenizer_path)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_by_token_count(batch):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    ids = F.coalesce(
        F.col("ids").cast("array<int>"), F.array().cast("array<int>")
    ).alias("ids")
    return encoded.select(F.col("doc_id").cast("bigint"), ids).mapInArrow(
        decode_ids, "doc_id bigint, text string"
    )


class MergeTable:
    """BPE merge rules, stored as sorted pair keys with their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._products = np.array(ids, np.int64).reshape(-1, 3).T
        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        self._no_merge = len(merges)
        self._keys, self._ranks = keys[order], np.append(order, self._no_merge)
        self._seams = np.unique(
            [
                vocabulary[left[-1]] << 32 | vocabulary[right[0]]
                for left, right in merges
            ]
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as flat symbols and offsets, and return their tokens in the same layout.

        Each iteration merges the occurrences of the lowest-ranked pair in every unfinished word.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        symbols = symbols.astype(np.int64)
        span_ids = self._stretches(symbols, offsets)
        ranks = self._pair_ranks(symbols, span_ids, positions)
        while len(symbols):
            bounds = run_bounds(span_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != self._no_merge
            tokens[positions[~active]] = symbols[~active]

            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[left_idx] = self._products[ranks[left_idx]]
            active[left_idx + 1] = False
            ranks[left_idx] = -1
            symbols = symbols[active]
            span_ids = span_ids[active]
            positions = positions[active]
            ranks = ranks[active]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._pair_ranks(symbols, span_ids, changed_idx)
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Assign each symbol a span id, splitting words between any two characters that no merge rule joins.

        The spans produce the same tokens as the whole word. They merge in parallel, so a very long word
        takes a few iterations rather than one per distinct merge.
        """
        is_span_start = np.ones(len(symbols), bool)
        is_span_start[1:] = (
            find_sorted_indices(symbols[:-1] << 32 | symbols[1:], self._seams) < 0
        )
        is_span_start[offsets[offsets < len(symbols)]] = True
        return np.cumsum(is_span_start)

    def _pair_ranks(
        self, symbols: np.ndarray, span_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        ranks = self._ranks[
            find_sorted_indices(
                symbols[left_idx] << 32 | symbols[right_idx], self._keys
            )
        ]
        return np.where(
            (right_idx > left_idx) & (span_ids[left_idx] == span_ids[right_idx]),
            ranks,
            self._no_merge,
        )


class Codec:
    """A byte-level BPE encoder and decoder, built from the contents of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._merges = MergeTable(
            vocabulary,
            [pair.split(" ") if isinstance(pair, str) else pair for pair in merges],
        )
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)

        # Represent each added token as a single-symbol word, using a code point above the byte alphabet.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _build_byte_decoder()
        self._spellings = {
            token: chr(ord(max(byte_decoder)) + offset)
            for offset, token in enumerate(added_tokens, 1)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        symbol_ids = {char: vocabulary[char] for char in byte_decoder}
        symbol_ids |= {
            char: added_tokens[token] for token, char in self._spellings.items()
        }
        self._symbol_ids = np.array(
            [symbol_ids.get(chr(code), -1) for code in range(ord(max(symbol_ids)) + 1)]
        )

        bytes_by_id = {
            vocabulary[tok]: bytes(map(byte_decoder.get, tok))
            for tok in vocabulary.keys() - added_tokens
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._token_bytes = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )
        self._encoder = pieces.PieceEncoder(self._encode_pieces, added_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        empty_token_id = len(self._token_bytes) - 1
        clamped_ids = np.minimum(
            ids.flatten().fill_null(empty_token_id).to_numpy().view(np.uint32),
            empty_token_id,
        )
        data, offsets = get_text_buffers(self._token_bytes.take(clamped_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_pieces(self, all_pieces: list[str]) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in batched(all_pieces, PIECES_PER_BATCH):
            pre_tokenized = [self._words(piece) for piece in batch]
            words = [word for piece in pre_tokenized for word in piece]
            symbols = self._symbol_ids[
                np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
            ]
            tokens, offsets = self._merges.apply(
                symbols, lengths_to_offsets([len(word) for word in words])
            )
            encoded.append(
                to_list_array(
                    tokens,
                    offsets[
                        lengths_to_offsets([len(piece) for piece in pre_tokenized])
                    ],
                )
            )
        return pa.concat_arrays(encoded)

    def _words(self, piece: str) -> list[str]:
        """Pre-tokenize a piece into words, with one character per byte or added token."""
        words = []
        for part in self._added_pattern.split(piece):
            if part in self._spellings:
                words.append(self._spellings[part])
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words


def _make_codec_loader(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    tokenizer_json = pieces.read_tokenizer(tokenizer_path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not any(
        map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        )
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_text = not config["normalizer"] and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if not ("merges" in model and is_plain and is_byte_level and preserves_text):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE")
    if not pieces.supports_added_tokens(config["added_tokens"]):
        raise ValueError(
            f"{tokenizer_path} has added tokens that hold or absorb spaces or punctuation"
        )
    use_small_batches(df.sparkSession)
    return cache_per_worker(df.sparkSession, Codec, tokenizer_json)


def _split_by_token_count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``IDS_PER_BATCH`` ids, since decoding uses tens of bytes of memory per id."""
    return split_by_weight(
        batch, batch["ids"].value_lengths().to_numpy(), IDS_PER_BATCH
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes use their own code point; the rest count up from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return visible | {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the leftmost."""
    bounds = run_bounds(left_idx - np.arange(len(left_idx)))
    return left_idx[
        (left_idx - np.repeat(left_idx[bounds[:-1]], np.diff(bounds))) % 2 == 0
    ]
