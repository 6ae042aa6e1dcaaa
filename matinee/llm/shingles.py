"""Word shingle sets, and parity sketches that give a lower bound on their symmetric difference."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.matrices import expand_ranges
from matinee.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
    hash_integers,
    get_text_buffers,
)

SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)

MIN_BAND_SIZE = 8
BAND_GROWTH = Fraction(3, 2)
# Using more blocks than the pigeonhole principle requires lets a set skip its most frequent blocks.
EXTRA_BLOCK_FRACTION = Fraction(1, 4)
EXTRA_BLOCKS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria: a Jaccard similarity ``threshold`` over sets of ``shingle_words``-word shingles."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
        )
        data, text_offsets = get_text_buffers(normalized)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_bounds[0::2]
        ends = word_bounds[1::2]
        word_offsets = np.searchsorted(starts, text_offsets)
        n_words = np.diff(word_offsets)

        # Pad each text with empty words so that a text shorter than one shingle becomes a single shingle.
        n_padding = self.shingle_words - 1
        word_hashes = np.insert(
            hash_spans(data, starts, ends - starts),
            np.repeat(word_offsets[1:], n_padding),
            0,
        )
        hashes = np.zeros(len(word_hashes) - n_padding, np.uint64)
        for position in range(self.shingle_words):
            hashes *= SHINGLE_BASE
            hashes += word_hashes[position : position + len(hashes)]
        counts = np.maximum(n_words - n_padding, np.minimum(n_words, 1))
        shingles = hash_integers(
            hashes[
                expand_ranges(
                    word_offsets[:-1] + n_padding * np.arange(len(texts)), counts
                )
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )

    def block_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Table:
        """Return ``row, band, n_needed, key`` for every sketch block of each non-empty set.

        A pair is joined in the size band of its smaller set, so each set is sketched for its own band
        and, if a match could be that small, for the band below. Each shingle is XORed into one block,
        so each shingle in the symmetric difference changes at most one block key. Similar sets
        therefore share at least ``n_needed`` keys.
        """
        sizes = np.diff(offsets)
        band_limits = self._band_tops()
        own_bands = np.searchsorted(band_limits, sizes)
        min_bands = np.searchsorted(
            band_limits, -(-sizes * self.ratio.numerator // self.ratio.denominator)
        )
        rows = np.concatenate(
            [np.flatnonzero(sizes > 0), np.flatnonzero(min_bands < own_bands)]
        )
        bands = np.concatenate([own_bands[sizes > 0], min_bands[min_bands < own_bands]])
        sizes = sizes[rows]

        n_blocks = self._most_different(band_limits[bands]) + 1
        n_blocks += (
            n_blocks
            * EXTRA_BLOCK_FRACTION.numerator
            // EXTRA_BLOCK_FRACTION.denominator
            + EXTRA_BLOCKS
        )
        n_needed = n_blocks - self._most_different(
            np.minimum(sizes, band_limits[bands])
        )
        block_offsets = lengths_to_offsets(n_blocks)

        # Assign shingles to blocks by their high bits, so that each block's sorted shingles are contiguous.
        row_shingles = shingles[expand_ranges(offsets[rows], sizes)]
        block_ids = (row_shingles >> 33).view(np.int64) * np.repeat(
            n_blocks, sizes
        ) >> 31
        block_ids += np.repeat(block_offsets[:-1], sizes)
        run_starts = np.flatnonzero(run_start_mask(block_ids))
        keys = hash_integers(expand_ranges(bands << 32, n_blocks))
        keys[block_ids[run_starts]] ^= np.bitwise_xor.reduceat(row_shingles, run_starts)
        return pa.table(
            {
                "row": np.repeat(rows, n_blocks),
                "band": np.repeat(bands.astype(np.int8), n_blocks),
                "n_needed": np.repeat(n_needed.astype(np.int32), n_blocks),
                "key": keys.view(np.int64),
            }
        )

    def _most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of similar sets that share at most ``sizes`` shingles."""
        return (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.numerator
        )

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets fall in the same band or in adjacent bands."""
        growth = max(BAND_GROWTH, 1 / self.ratio)
        band_limits = [MIN_BAND_SIZE]
        while band_limits[-1] < 2**31:
            band_limits.append(ceil(band_limits[-1] * growth))
        return np.array(band_limits)


def parity_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build a sketch of ``n_words`` 64-bit words in which each shingle flips one bit.

    Shared shingles cancel, so the Hamming distance of two sketches never exceeds the symmetric difference.
    """
    flip_counts = np.bincount(
        (shingles % np.uint64(64 * n_words)).view(np.int64), minlength=64 * n_words
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)
