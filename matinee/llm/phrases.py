"""Prefix-free parsing of byte sequences, and suffix sorting based on the parse.

A *substring* here is the ``length`` bytes starting at a given position. A *trigger* is a short window
with a low rolling hash. The bytes leading up to a trigger form a *phrase*, and each substring belongs
to the phrase of its first trigger. This assignment depends only on the substring's own bytes, so equal
substrings belong to phrases that end in equal triggers, at the same distance from those triggers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matinee.llm.arrays import duplicate_mask, hash_spans, run_start_mask

HASH_BASE = 0x9E3779B1
MAX_TRIGGER_LENGTH = 32

# A window's priority and its position in the current block are packed into one 32-bit integer.
POSITION_BITS = 17
PRIORITY_BITS = 32 - POSITION_BITS


@dataclass(frozen=True)
class PhraseParser:
    """Parser for finding duplicate ``length``-byte substrings. About one window in ``trigger_period`` is a trigger."""

    length: int
    trigger_period: int

    def __post_init__(self) -> None:
        if not 1 <= self.length < 1 << PRIORITY_BITS or self.trigger_period < 1:
            raise ValueError(
                f"the length must lie in [1, {1 << PRIORITY_BITS}), and the period must be positive"
            )

    @property
    def window(self) -> int:
        """Trigger window size in bytes: a power of two, well below ``length``."""
        return min(MAX_TRIGGER_LENGTH, 1 << max(0, self.length.bit_length() - 3))

    def parse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each phrase's start position, substring count and trigger offset, one block at a time.

        Substrings that would extend past the end of their text are excluded.
        """
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        step = (1 << POSITION_BITS) - self.length
        for block_start in range(0, len(data) - self.length + 1, step):
            triggers = self._first_triggers(
                data[block_start : block_start + step + self.length - 1]
            )
            is_boundary = run_start_mask(triggers)
            for text_bounds in (offsets, start_limits):
                low, high = np.searchsorted(
                    text_bounds, [block_start, block_start + len(triggers)]
                )
                is_boundary[text_bounds[low:high] - block_start] = True
            bounds = np.flatnonzero(is_boundary)
            starts = block_start + bounds
            is_valid = (
                starts
                < start_limits[np.searchsorted(offsets, starts, side="right") - 1]
            )
            yield starts[is_valid], np.diff(bounds, append=len(triggers))[is_valid], (
                triggers[bounds] - bounds
            )[is_valid]

    def trigger_hashes(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        return hash_spans(data, triggers, np.full(len(triggers), self.window))

    def compare_suffixes(
        self,
        data: np.ndarray,
        triggers: np.ndarray,
        trigger_offsets: np.ndarray,
        n_substrings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the phrases' substrings and return masks of duplicates and of first occurrences in sort order.

        Both masks have one row per phrase and one column per distance from the trigger. A substring is
        a suffix of a dictionary phrase followed by a suffix of the parse. Phrase suffixes are
        prefix-free, so sorting by dictionary suffix and then by parse suffix makes equal substrings
        adjacent. Both are ranked once per phrase, comparing at most ``length`` bytes.
        """
        substrings = sliding_window_view(np.pad(data, self.length), self.length)
        reversed_phrases = substrings[triggers][:, ::-1] * (
            np.arange(self.length) < trigger_offsets[:, None]
        )
        dictionary_ranks, dictionary_lcp = _rank_rows(reversed_phrases)
        parse_ranks, parse_lcp = _rank_rows(substrings[triggers + self.length])

        n_distances = int(trigger_offsets.max(initial=0)) + 1
        is_duplicate, is_first = np.zeros((2, n_distances, len(triggers)), bool)
        for distance in range(n_distances):
            phrases = np.flatnonzero(
                (distance <= trigger_offsets)
                & (distance > trigger_offsets - n_substrings)
            )
            phrase_suffixes = np.cumsum(dictionary_lcp < distance)[
                dictionary_ranks[phrases]
            ]
            parse_suffixes = np.cumsum(parse_lcp < self.length - distance)[
                parse_ranks[phrases]
            ]
            ranks = phrase_suffixes << 32 | parse_suffixes
            sort_order = np.argsort(ranks)
            is_run_start = run_start_mask(ranks[sort_order])
            is_first[distance, phrases[sort_order]] = is_run_start
            is_duplicate[distance, phrases[sort_order]] = duplicate_mask(is_run_start)
        return is_duplicate.T, is_first.T

    def _first_triggers(self, block: np.ndarray) -> np.ndarray:
        """Return the position of the first trigger for each substring in the block.

        A substring with no trigger falls back to its lowest-hash window, which bounds the phrase length.
        """
        hashes = (block + np.uint32(1)) * np.uint32(HASH_BASE)
        width = 1
        while width < self.window:
            hashes = (
                hashes[:-width] * np.uint32(pow(HASH_BASE, width, 1 << 32))
                + hashes[width:]
            )
            width *= 2
        priorities = np.maximum(
            hashes >> POSITION_BITS, ((1 << PRIORITY_BITS) - 1) // self.trigger_period
        )
        rolling_min = priorities << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint32
        )
        n_covered = 1
        n_windows = self.length - self.window + 1
        while n_covered < n_windows:
            shift = min(n_covered, n_windows - n_covered)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            n_covered += shift
        return rolling_min & ((1 << POSITION_BITS) - 1)


def _rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dense rank and the longest common prefix (LCP) array of the sorted distinct rows."""
    width = rows.shape[1]
    distinct, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"S{width}").ravel(), return_inverse=True
    )
    distinct = distinct.view(np.uint8).reshape(-1, width)
    return ranks, np.append(0, (distinct[1:] != distinct[:-1]).argmax(axis=1))
