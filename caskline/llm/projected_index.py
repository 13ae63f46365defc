"""Stable random projections, kd-trees, and per-block vector search with a chi-square stopping test.

See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with
a Tiny Index" (2014). Under ``m`` Gaussian projections, the ratio of squared projected distance to squared true
distance is chi-square with ``m`` degrees of freedom. Candidates are therefore verified by increasing projected
distance, until any row closer than the k-th best would have been found with the chosen confidence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from caskline.llm.batches import sizes_to_offsets, positions_within_runs

_LEAF_SIZE = 256
_RADIUS_GROWTH_FACTOR = 2.0
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection, using the series for the incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 200))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def squared_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to a bounding box."""
    delta = points - points.clip(low, high)
    return (delta * delta).sum(axis=-1)


@dataclass(frozen=True)
class Projection:
    """Maps rows and queries to a unit sphere, where a larger inner product is a smaller distance, then projects them.

    Rows are divided by the maximum row norm, ``longest``, and given one extra coordinate to reach unit norm.
    """

    dimensions: int
    seed: int
    longest: float
    quantile: float

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project corpus vectors."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.column_stack([extra_coord, scaled]) @ self._directions(vectors)

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and project query vectors."""
        return (
            vectors
            / np.hypot.reduce(np.abs(vectors), axis=1)[:, None]
            @ self._directions(vectors)[1:]
        )

    def cosines(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product to a cosine on the unit sphere, or ``-inf`` if it is unknown."""
        cosines = scores / np.hypot.reduce(np.abs(queries), axis=1) / self.longest
        return np.where(np.isfinite(cosines), cosines, -np.inf)

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected stopping radius, which very likely covers any row of at least this cosine."""
        return self.quantile * (2 - 2 * cosines + _ROUNDING_TOLERANCE)

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1] + 1, self.dimensions)
        )


class KdTree:
    """A kd-tree that splits at the median of the widest axis until leaves hold at most ``leaf_size`` points."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = _LEAF_SIZE,
        rows: np.ndarray | None = None,
    ):
        self._rows = np.arange(len(points)) if rows is None else rows
        node_points = points[self._rows]
        self._low = node_points.min(axis=0, initial=np.inf)
        self._high = node_points.max(axis=0, initial=-np.inf)
        self._halves = []
        if len(node_points) > leaf_size:
            self._axis = np.argmax(self._high - self._low)
            lower, upper = np.array_split(
                self._rows[np.argsort(node_points[:, self._axis], kind="stable")], 2
            )
            self._border = (
                points[lower[-1], self._axis] + points[upper[0], self._axis]
            ) / 2
            self._halves = [
                KdTree(points, leaf_size, lower),
                KdTree(points, leaf_size, upper),
            ]

    def leaves_of(self, points: np.ndarray, node_id: int = 1) -> np.ndarray:
        """Return the id of the leaf that each point falls into."""
        leaf_ids = np.full(len(points), node_id)
        if self._halves and len(points):
            sides = points[:, self._axis] > self._border
            for side, child in enumerate(self._halves):
                leaf_ids[sides == side] = child.leaves_of(
                    points[sides == side], 2 * node_id + side
                )
        return leaf_ids

    def reached(
        self, centres: np.ndarray, sq_radii: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each leaf's rows with the subset of ``query_idx`` whose search ball intersects its bounding box."""
        query_idx = query_idx[
            squared_distances_to_box(centres[query_idx], self._low, self._high)
            <= sq_radii[query_idx]
        ]
        if len(query_idx):
            if not self._halves:
                yield self._rows, query_idx
            for child in self._halves:
                yield from child.reached(centres, sq_radii, query_idx)


class BlockIndex:
    """A kd-tree index over one block of vectors. Duplicate vectors are indexed once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._vectors, inverse, self._copies = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        self._ids = ids[np.lexsort([ids, inverse])]
        self._projection = projection
        self._scaled = self._vectors / projection.longest
        self._slack = (
            _ROUNDING_TOLERANCE * np.abs(self._scaled).max() + np.finfo(float).tiny
        )
        self._points = projection.of_rows(self._vectors)
        self._tree = KdTree(self._points)

    def search(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and inner product of each query's top ``k`` at or above its minimum score."""
        query_idx, rows = self._finalists(queries, min_scores, k)
        # Sum from left to right so that a score does not depend on the other rows in the block.
        scores = sum(
            queries[query_idx, axis] * self._vectors[rows, axis]
            for axis in range(queries.shape[1])
        )
        counts = np.minimum(self._copies[rows], k)
        ids = self._ids[
            np.repeat(sizes_to_offsets(self._copies)[rows], counts)
            + positions_within_runs(counts)
        ]
        query_idx, scores = np.repeat(query_idx, counts), np.repeat(scores, counts)
        top_k = np.lexsort([ids, -scores, query_idx])[
            positions_within_runs(np.bincount(query_idx)) < k
        ]
        return query_idx[top_k], ids[top_k], scores[top_k]

    def _finalists(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find top-k candidates by expanding each query's projected search radius until the stopping test passes."""
        centres = self._projection.of_queries(queries)
        stopping_radius = self._projection.reach
        top_k = np.repeat(
            self._projection.cosines(queries, min_scores)[:, None], k, axis=1
        )
        queries = queries / np.hypot.reduce(np.abs(queries), axis=1)[:, None]
        inner = np.full(len(queries), -np.inf)
        outer = np.minimum(stopping_radius(top_k[:, 0]), stopping_radius(0.97))
        active = np.arange(len(queries))
        candidates = [(active[:0], active[:0], np.empty(0))]
        while len(active):
            for rows, query_idx in self._tree.reached(
                centres, outer + _ROUNDING_TOLERANCE, active
            ):
                query_points = centres[query_idx]
                points = self._points[rows]
                sq_dists = (
                    (query_points * query_points).sum(axis=1)[:, None]
                    + (points * points).sum(axis=1)
                    - 2 * query_points @ points.T
                )
                in_shell = (sq_dists > inner[query_idx, None]) & (
                    sq_dists <= outer[query_idx, None]
                )
                masks = in_shell.any(axis=1), in_shell.any(axis=0)
                query_idx = query_idx[masks[0]]
                rows = rows[masks[1]]
                cosines = np.where(
                    in_shell[np.ix_(*masks)],
                    queries[query_idx] @ self._scaled[rows].T,
                    -np.inf,
                )
                top_k[query_idx] = np.partition(
                    np.hstack([top_k[query_idx], cosines]), -k, axis=1
                )[:, -k:]
                query_pos, row_pos = np.nonzero(
                    cosines > top_k[query_idx, :1] - self._slack
                )
                candidates.append(
                    (query_idx[query_pos], rows[row_pos], cosines[query_pos, row_pos])
                )
            limits = stopping_radius(top_k[:, 0])
            active = active[outer[active] < limits[active]]
            # With fewer than k results, the search stops only once the radius is infinite.
            inner = outer
            outer = np.minimum(
                np.where(
                    outer < stopping_radius(-1), outer * _RADIUS_GROWTH_FACTOR, np.inf
                ),
                limits,
            )
        query_idx, rows, cosines = map(np.concatenate, zip(*candidates))
        in_top_k = cosines > top_k[query_idx, 0] - self._slack
        return query_idx[in_top_k], rows[in_top_k]
