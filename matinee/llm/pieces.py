"""Cached tokenization that splits texts into pieces to avoid re-encoding repeated words."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from matinee.functions.matrices import find_indices
from matinee.llm.arrays import to_binary_array, to_list_array, get_text_buffers

TEXT_BYTES = 8 << 20
CACHE_BYTES = 64 << 20

# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved against ``TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_text(encoding="utf-8")


def supports_added_tokens(added_tokens: Iterable[dict]) -> bool:
    """Return whether ``PieceEncoder`` keeps a tokenizer definition's added tokens intact."""
    return not any(
        set(token["content"]) & set(" .,")
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in added_tokens
    )


class PieceEncoder:
    """Encodes texts using a bounded cache of token ids per piece.

    Texts are split before a space that precedes a word, and between a letter and a period or comma.
    Tokenizers that pre-tokenize into runs of letters, digits and symbols never merge across these boundaries.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        added_tokens: Iterable[str],
    ):
        self._encode_pieces = encode_pieces
        self._leads_word = np.ones(256, bool)
        self._leads_word[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(texts)
        piece_offsets = self._cuts(data, offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[self._leads_word[data[spaces + 1]]]] = True
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        lowercased = data[before_punctuation] | 0x20
        is_boundary[
            before_punctuation[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        # Frequent pieces tend to be cached early, so evict the newer half when the cache is full.
        while self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._pieces, self._ids = (
                self._pieces[: len(self._pieces) // 2],
                self._ids[: len(self._ids) // 2],
            )
        piece_indices = find_indices(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(cache_misses.cast(pa.string()).to_pylist())]
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        return self._ids.take(cache_indices)
