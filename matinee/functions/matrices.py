"""NumPy helpers for processing bounded batches of data inside Spark tasks."""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.numbers import SCORE_DECIMALS

# For pairwise products, keys present in at least this fraction of the vectors are stored in a dense matrix.
COMMON_KEY_FRACTION = 1 / 16


class Vectors:
    """An Arrow column of vectors in coordinate (COO) format: ``rows``, ``keys`` and ``values``, ordered by row.

    A map supplies its own keys and values, a string array is a set with weight 1 per element, and a
    numeric array is keyed by index.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = column.offsets.to_numpy()
        entries = column.values[offsets[0] : offsets[-1]]
        self.sizes = np.diff(offsets)
        self.rows = np.repeat(np.arange(len(column)), self.sizes)
        if pa.types.is_map(column.type):
            self.keys, values = entries.flatten()
        elif pa.types.is_floating(entries.type):
            self.keys = pa.array(expand_ranges(0, self.sizes))
            values = entries
        else:
            self.keys, values = entries, np.ones(len(entries))
        self.values = np.asarray(values, dtype=np.float64)

    def __len__(self) -> int:
        return len(self.sizes)

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.values**2, minlength=len(self)))

    def normalize(self) -> "Vectors":
        """L2-normalize every vector in place. Zero vectors are unchanged."""
        norms = self.lengths()
        self.values = self.values / np.where(norms > 0, norms, 1.0)[self.rows]
        return self

    def dense(self, keys: pa.Array) -> np.ndarray:
        """Return a dense matrix with one row per vector and one column per given key. Other keys are ignored."""
        columns = find_indices(self.keys, keys)
        is_known = columns >= 0
        matrix = np.zeros((len(self), len(keys)))
        matrix[self.rows[is_known], columns[is_known]] = self.values[is_known]
        return matrix


class PairProducts:
    """Dot products of selected vector pairs, using a dense matrix for common keys and binary search for rare keys."""

    def __init__(self, vectors: Vectors):
        keys = pc.unique(vectors.keys)
        codes = find_indices(vectors.keys, keys)
        is_common = np.bincount(
            codes, minlength=len(keys)
        ) >= COMMON_KEY_FRACTION * len(vectors)
        self._sizes = vectors.sizes
        self._dense = vectors.dense(keys.filter(pa.array(is_common)))

        rare_idx = np.flatnonzero(~is_common[codes])
        entries = vectors.rows[rare_idx] << 32 | codes[rare_idx]
        order = np.argsort(entries)
        self._entries = entries[order]
        self._values = vectors.values[rare_idx[order]]
        self._n_rare = np.bincount(vectors.rows[rare_idx], minlength=len(vectors))
        self._starts = np.cumsum(self._n_rare) - self._n_rare

    def dot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the dot product of the vectors at each pair of row indices."""
        shorter = np.where(
            self._n_rare[left] <= self._n_rare[right], left, right
        ).astype(np.int64)
        longer = left + right - shorter
        lengths = self._n_rare[shorter]
        pair_idx = np.repeat(np.arange(len(left)), lengths)
        probe_idx = expand_ranges(self._starts[shorter], lengths)
        targets = self._entries[probe_idx] + ((longer - shorter)[pair_idx] << 32)
        match_idx = np.searchsorted(self._entries, targets).clip(
            max=len(self._entries) - 1
        )
        products = np.where(
            self._entries[match_idx] == targets,
            self._values[probe_idx] * self._values[match_idx],
            0.0,
        )
        dense_dots = np.einsum("ij,ij->i", self._dense[left], self._dense[right])
        return dense_dots + np.bincount(pair_idx, products, minlength=len(left))

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair of sets, or 0 if both are empty."""
        intersection_sizes = self.dot(left, right)
        return intersection_sizes / np.maximum(
            self._sizes[left] + self._sizes[right] - intersection_sizes, 1
        )


def find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def factorize_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids as consecutive integers in ascending id order. Return the codes and one input index per code."""
    codes = find_indices(ids, pc.unique(ids).sort()).astype(np.int64)
    index_by_code = np.empty(codes.max() + 1, dtype=np.int64)
    index_by_code[codes] = np.arange(len(codes))
    return codes, index_by_code


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    return np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(
        len(column), -1
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def top_k_columns(
    scores: np.ndarray, k: int, decimals: int = SCORE_DECIMALS
) -> np.ndarray:
    """Return the column indices of each row's top k rounded scores, in column order. Ties favor the lower index.

    The top k must lie in the k blocks of adjacent columns with the highest maxima or in the remainder
    after the last full block, so only those are searched. This is fastest on a column-major matrix.
    """
    n_rows, n_columns = scores.shape
    k = min(k, n_columns)
    block_size = isqrt(n_columns // k)
    remainder_start = n_columns - n_columns % block_size
    block_maxima = (
        scores.T[:remainder_start].reshape(-1, block_size, n_rows).max(axis=1).T
    )
    top_block_columns = _stable_top_k(block_maxima.round(decimals), k)[
        :, :, None
    ] * block_size + np.arange(block_size)
    remainder_columns = np.tile(np.arange(remainder_start, n_columns), (n_rows, 1))
    columns = np.hstack([top_block_columns.reshape(n_rows, -1), remainder_columns])
    candidate_scores = np.take_along_axis(scores, columns, axis=1).round(decimals)
    return np.take_along_axis(columns, _stable_top_k(candidate_scores, k), axis=1)


def _stable_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    scores = np.ascontiguousarray(scores)
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    if np.count_nonzero(tied) > remaining_slots.sum():
        tied &= tied.cumsum(axis=1) <= remaining_slots
    return np.flatnonzero(above | tied).reshape(-1, k) % scores.shape[1]
