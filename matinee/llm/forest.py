"""Random projection forest for maximum inner product search, with one priority queue across all trees."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MIN_POINTS_PER_SPLIT = 16
PATH_BITS = 48


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, each with one projection direction per level and one split threshold per node.

    Items are divided by the maximum norm (``longest``) and augmented with an extra coordinate that puts
    them on the unit sphere. Queries use 0 for it, so the nearest item has the largest inner product.

    The sample is too small to fit nodes below ``fitted_depth``, so they split at the median over the
    points of their ancestor at that depth. This keeps the model small even for deep trees. A leaf id
    stores the tree index in the high bits and the path, one bit per level, in the low bits.
    """

    directions: np.ndarray
    cuts: np.ndarray
    fitted_depth: int
    longest: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_trees: int, depth: int, seed: int
    ) -> "Forest":
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1] + 1
        rotations = np.linalg.qr(
            rng.normal(size=(n_trees, max(n_dims, depth), min(n_dims, depth)))
        ).Q
        directions = rotations.transpose(0, 2, 1) if depth <= n_dims else rotations
        fitted_depth = min(
            depth, max(0, (len(sample) // MIN_POINTS_PER_SPLIT).bit_length() - 1)
        )
        forest = cls(
            directions,
            np.zeros((n_trees, depth, 1 << fitted_depth)),
            fitted_depth,
            max_norm,
        )

        points = forest._lift(sample)
        for tree in range(n_trees):
            nodes = np.zeros(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ points.T):
                ancestors = nodes >> max(0, level - fitted_depth)
                forest.cuts[tree, level] = _group_medians(
                    projections, ancestors, 1 << fitted_depth
                )
                nodes = 2 * nodes + (projections > forest.cuts[tree, level, ancestors])
        return forest

    @property
    def n_trees(self) -> int:
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, items: np.ndarray) -> np.ndarray:
        """Return the leaf id of each item (row) in each tree (column)."""
        projections = self.directions @ self._lift(items).T
        trees = np.arange(self.n_trees)[:, None]
        nodes = np.zeros((self.n_trees, len(items)), np.int64)
        for level in range(self.depth):
            thresholds = self.cuts[
                trees, level, nodes >> max(0, level - self.fitted_depth)
            ]
            nodes = 2 * nodes + (projections[:, level] > thresholds)
        return (trees << PATH_BITS | nodes).T

    def searches(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Yield one iterator per query over the leaf ids of all trees, in best-first order."""
        thresholds = self.cuts.tolist()
        for query in queries / np.linalg.norm(queries, axis=1, keepdims=True):
            yield self._search(
                (self.directions[:, :, :-1] @ query).tolist(), thresholds
            )

    def _search(
        self, projections: list[list[float]], thresholds: list[list[list[float]]]
    ) -> Iterator[int]:
        """Search all trees with one priority queue, ranking branches by the sum of squared margins crossed."""
        depth = self.depth
        shifts = [max(0, level - self.fitted_depth) for level in range(self.depth)]
        queue = [(0.0, tree, 0, 0) for tree in range(self.n_trees)]
        while queue:
            distance, tree, first_level, node = heapq.heappop(queue)
            for level in range(first_level, depth):
                margin = (
                    projections[tree][level]
                    - thresholds[tree][level][node >> shifts[level]]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (distance + margin * margin, tree, level + 1, node ^ 1)
                )
            yield tree << PATH_BITS | node

    def _lift(self, items: np.ndarray) -> np.ndarray:
        scaled = items / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
        )


def _group_medians(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the midpoint of each group's two middle values. The result for an empty group is arbitrary."""
    sorted_values = values[np.lexsort((values, groups))]
    sizes = np.bincount(groups, minlength=n_groups)
    upper_idx = np.minimum(np.cumsum(sizes) - sizes + sizes // 2, len(values) - 1)
    return (sorted_values[upper_idx - (sizes > 1)] + sorted_values[upper_idx]) / 2
