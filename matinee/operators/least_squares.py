"""Per-block computations for one half-iteration of alternating least squares (ALS).

A movie's factors depend on the factors of the users who rated it. A user block with many ratings of
the movie sends only their pre-aggregated normal equations. For other movies it sends the user factors,
each at most once per movie block. Popular movies are therefore cheap, and their ratings are never
shuffled to a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.functions.numbers import TOLERANCE
from matinee.operators.blocks import (
    Batches,
    MovieBlock,
    PackFn,
    ReceivedMessages,
    BlockSlice,
    UserBlock,
)
from matinee.runtime.bundles import Arrays, TileRequest

RATING_TOO_LARGE_MESSAGE = "a rating lies too far from its user's mean for the solver; validate_ratings sorts such rows out"

# Pre-aggregate a movie's equations in any user block with at least this many of its ratings. A lower threshold
# would barely reduce the vectors sent, since most are needed for the same users' other movies anyway.
MIN_RATINGS_TO_PREAGGREGATE = 256

# Number of vector entries a task gathers per batch.
ENTRIES_PER_BATCH = 1 << 17

# Batches of user or movie indices and their normal equations, with the right-hand side as the last column.
NormalEquations = Iterator[tuple[np.ndarray, np.ndarray]]


def centered(batches: Batches) -> Batches:
    """Subtract each user's mean from a block's ratings.

    Each mean must precede that user's ratings, as the ``value`` of a row with a null ``movie_id``.
    """
    last_mean = 0.0
    for batch in batches:
        is_mean = np.asarray(batch["movie_id"].is_null())
        values = np.asarray(batch["value"])
        means = np.append(last_mean, values[is_mean])
        last_mean = means[-1]
        values = values - means[np.cumsum(is_mean)]
        if not (np.abs(values) <= np.finfo(np.float32).max).all():
            raise ValueError(RATING_TOO_LARGE_MESSAGE)
        values[np.abs(values) < TOLERANCE] = 0
        if not is_mean.all():
            yield batch.drop_columns("value").append_column(
                "value", pa.array(values)
            ).filter(~is_mean)


def describe_share(share: BlockSlice) -> Arrays:
    """Return the unaggregated ratings for a movie block, with each rater's index into the vectors sent."""
    is_unaggregated = np.repeat(
        share.counts < MIN_RATINGS_TO_PREAGGREGATE, share.counts
    )
    user_indices = np.unique(share.users[is_unaggregated], return_inverse=True)[1]
    return {
        "raters": user_indices.astype(np.int32),
        "values": share.values[is_unaggregated],
    }


def build_user_messages(
    block: UserBlock, user_factors: np.ndarray, pack: PackFn
) -> pa.Table:
    """Build messages with the user factors and pre-aggregated equations that each movie block needs."""
    upper = _upper_triangle_indices(user_factors.shape[1])

    def build_request(share: BlockSlice) -> TileRequest:
        is_aggregated = share.counts >= MIN_RATINGS_TO_PREAGGREGATE
        rating_mask = np.repeat(is_aggregated, share.counts)
        sums = np.empty((is_aggregated.sum(), len(upper[0])))
        for movies, systems in _build_normal_equations(
            user_factors,
            share.users[rating_mask],
            share.values[rating_mask],
            share.counts[is_aggregated],
        ):
            sums[movies] = systems[:, *upper]
        return (
            share.movie_block,
            np.flatnonzero(np.bincount(share.users[~rating_mask])),
            {"sums": sums},
        )

    return pack(block.number, user_factors, map(build_request, block.shares()))


def solve_users(
    block: UserBlock, messages: ReceivedMessages, penalty: float
) -> np.ndarray:
    """Solve for the block's user factors given the received movie factors."""
    movie_factors = block.received(messages)
    equations = _build_normal_equations(
        movie_factors, block.movies, block.values, block.counts
    )
    return _solve_normal_equations(
        equations, penalty * block.counts, movie_factors.shape[1]
    )


def solve_movies(
    block: MovieBlock, messages: ReceivedMessages, penalty: float, rank: int
) -> np.ndarray:
    """Solve for the block's movie factors over all their ratings, given every user block's ``build_user_messages``."""
    n_movies = len(block.movie_ids)
    upper = _upper_triangle_indices(rank)
    counts = [slice_data["counts"] for slice_data in block.kept]
    popular_movies = np.unique(
        np.concatenate(
            [
                indices[n >= MIN_RATINGS_TO_PREAGGREGATE]
                for indices, n in zip(block.places, counts)
            ]
        )
    )
    slots = np.full(n_movies, -1)
    totals = np.zeros((len(popular_movies), len(upper[0])))
    slots[popular_movies] = np.arange(len(popular_movies))

    unaggregated, n_vectors = [], 0
    for slice_data, message, indices, n in zip(
        block.kept, messages, block.places, counts, strict=True
    ):
        is_aggregated, user_factors = n >= MIN_RATINGS_TO_PREAGGREGATE, message[
            "rows"
        ].reshape(-1, rank)
        totals[slots[indices[is_aggregated]]] += message["sums"].reshape(
            -1, len(upper[0])
        )
        movie_indices = np.repeat(
            indices[~is_aggregated].astype(np.int32), n[~is_aggregated]
        )
        unaggregated.append(
            (
                movie_indices,
                slice_data["raters"] + n_vectors,
                slice_data["values"],
                user_factors,
            )
        )
        n_vectors += len(user_factors)
    movie_indices, user_indices, values, user_factors = map(
        np.concatenate, zip(*unaggregated)
    )
    unaggregated.clear()
    order = np.argsort(movie_indices, kind="stable")
    n_unaggregated = np.bincount(movie_indices, minlength=n_movies)

    packed_indices = np.zeros((rank + 1, rank + 1), int)
    packed_indices[upper] = packed_indices.T[upper] = np.arange(len(upper[0]))

    def merge_equations() -> NormalEquations:
        for movies, systems in _build_normal_equations(
            user_factors, user_indices[order], values[order], n_unaggregated
        ):
            has_sums = slots[movies] >= 0
            systems[has_sums] += totals[slots[movies[has_sums]]][
                :, packed_indices[:rank]
            ]
            yield movies, systems

    return _solve_normal_equations(merge_equations(), penalty * block.counts(), rank)


def squared_errors(
    block: UserBlock, user_factors: np.ndarray, movie_factors: np.ndarray
) -> tuple[float, float]:
    """Return the block's sum of squared errors for the model and for a baseline that always predicts 0."""
    user_indices = block.users()
    batch_size = max(1, ENTRIES_PER_BATCH // user_factors.shape[1])
    model_sse = 0.0
    baseline_sse = 0.0
    for start in range(0, len(user_indices), batch_size):
        batch = slice(start, start + batch_size)
        values = block.values[batch].astype(float)
        predictions = np.einsum(
            "ij,ij->i",
            user_factors[user_indices[batch]],
            movie_factors[block.movies[batch]],
            dtype=float,
        )
        model_sse += ((values - predictions) ** 2).sum()
        baseline_sse += (values**2).sum()
    return model_sse, baseline_sse


def _upper_triangle_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper-triangle indices of the augmented normal equations; symmetry determines the rest."""
    return np.triu_indices(rank, m=rank + 1)


def _build_normal_equations(
    factors: np.ndarray,
    factor_indices: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
) -> NormalEquations:
    """Yield batches of normal equations, one system per user or movie.

    Ratings must be grouped in contiguous runs whose lengths are ``counts``. ``factor_indices`` maps each
    rating to its row of ``factors``. Runs of similar length are zero-padded to the same width, so that a
    batch can use a stacked matrix multiplication.
    """
    rank = factors.shape[1]
    starts = np.cumsum(counts) - counts
    rows_per_batch = max(1, ENTRIES_PER_BATCH // rank)
    pad_multiples = 1 << np.maximum(np.frexp(counts)[1] - 3, 0)
    widths = -(-counts // pad_multiples) * pad_multiples
    for width in np.unique(widths):
        same_width_ids = np.flatnonzero(widths == width)
        ids_per_batch = max(1, rows_per_batch // max(width, rank))
        for ids in np.split(
            same_width_ids, range(ids_per_batch, len(same_width_ids), ids_per_batch)
        ):
            systems = np.zeros((len(ids), rank, rank + 1))
            for start_offset in range(0, width, rows_per_batch):
                offsets = np.arange(
                    start_offset, min(width, start_offset + rows_per_batch)
                )
                rating_indices = starts[ids, None] + offsets
                augmented = np.empty((*rating_indices.shape, rank + 1))
                augmented[:, :, :rank] = factors.take(
                    factor_indices.take(rating_indices, mode="clip"), axis=0
                )
                augmented[:, :, rank] = values.take(rating_indices, mode="clip")
                augmented[offsets >= counts[ids, None]] = 0
                systems += augmented[:, :, :rank].mT @ augmented
            yield ids, systems


def _solve_normal_equations(
    equations: NormalEquations, penalties: np.ndarray, rank: int
) -> np.ndarray:
    solutions = np.empty((len(penalties), rank), np.float32)
    diagonal = np.arange(rank)
    try:
        for ids, systems in equations:
            # If the penalty is lost to rounding, the system may be singular, so check it with a Cholesky factorization.
            may_be_singular = (
                systems[:, diagonal, diagonal].max(axis=1) * np.finfo(float).eps
                > penalties[ids]
            )
            systems[:, diagonal, diagonal] += penalties[ids, None]
            np.linalg.cholesky(systems[may_be_singular, :, :rank])
            solutions[ids] = np.linalg.solve(
                systems[:, :, :rank], systems[:, :, rank:]
            )[:, :, 0]
    except np.linalg.LinAlgError as error:
        raise ValueError(RATING_TOO_LARGE_MESSAGE) from error
    if not np.isfinite(solutions).all():
        raise ValueError(RATING_TOO_LARGE_MESSAGE)
    return solutions
