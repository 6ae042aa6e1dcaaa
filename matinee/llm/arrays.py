"""NumPy and Arrow helpers for processing text batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.matrices import expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``n_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        yield from split_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), n_bytes
        )


def split_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices weighing about ``capacity``. Any excess is less than the slice's last row weight."""
    for start, end in pairwise(
        run_bounds(lengths_to_offsets(weights)[:-1] // capacity)
    ):
        yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, return a mask of the rows in runs of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return the 64-bit SplitMix64 hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.astype(np.uint64)
        return hash_integers(
            (words[offsets] << (64 - 8 * np.minimum(n_remaining, 8)))
            + n_remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * expand_ranges(1, n_tail_chunks)
    span_idx = np.repeat(long_spans, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
