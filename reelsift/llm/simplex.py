"""The n-simplex projection (Connor, Vadicamo and Rabitti, "High-dimensional simplexes", 2017).

Pivots span a base simplex. A point's distances to the pivots determine its *apex*: coordinates within
the base, plus an altitude above it. The distance between two points is bounded below by the distance
between their apexes, and above by the distance between one apex and the reflection of the other.
"""

from dataclasses import dataclass

import numpy as np

# Up to this norm, the sum of two squared distances fits in 64 bits.
MAX_VECTOR_NORM = 2**30 - 2**20

# Skip pivots that would push the base's condition number above this, as the apexes would lose too much precision.
_MAX_CONDITION_NUMBER = 1e6

# Widen bounds by this fraction of the summed squared norms, well above the rounding error at that condition number.
_TOLERANCE = 1e-4

_ELEMENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Simplex:
    """Integer `pivots` and the `vertices` of their base simplex, excluding the first vertex, which is the origin."""

    pivots: np.ndarray
    vertices: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray) -> "Simplex":
        """Build a base simplex from the first candidate and each later candidate that adds a dimension."""
        _validate_norms(candidates)
        edges = (candidates - candidates[0]).astype(np.float64)
        selected = []
        for index in np.flatnonzero(edges.any(axis=1)):
            trial_edges = edges[[*selected, index]]
            directions = trial_edges / np.linalg.norm(
                trial_edges, axis=1, keepdims=True
            )
            if np.linalg.cond(directions @ directions.T) <= _MAX_CONDITION_NUMBER:
                selected.append(index)
        return cls(
            candidates[[0, *selected]],
            np.linalg.cholesky(edges[selected] @ edges[selected].T),
        )

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's apex from its exact pivot distances: one coordinate per pivot, with the altitude last."""
        _validate_norms(points)
        distances = np.column_stack(
            [squared_distances(points, pivot) for pivot in self.pivots]
        )
        doubled_dot_products = (
            distances[:, :1]
            + squared_distances(self.pivots[1:], self.pivots[0])
            - distances[:, 1:]
        )
        apexes = np.zeros(distances.shape)
        for axis, vertex in enumerate(self.vertices):
            apexes[:, axis] = (
                doubled_dot_products[:, axis] / 2 - apexes[:, :axis] @ vertex[:axis]
            ) / vertex[axis]
        apexes[:, -1] = np.sqrt(np.maximum(distances[:, 0] - _squared_norms(apexes), 0))
        return apexes

    def place(self, centroids: np.ndarray) -> "Centroids":
        return Centroids(centroids, self.apexes(centroids))


@dataclass(frozen=True)
class Centroids:
    """Integer centroid `points` and their projected `apexes`."""

    points: np.ndarray
    apexes: np.ndarray

    def contenders(self, apexes: np.ndarray) -> np.ndarray:
        """Return a mask of candidate centroids per apex: those whose lower bound is at most the smallest upper bound."""
        squared_norm_sums = _squared_norms(apexes)[:, None] + _squared_norms(
            self.apexes
        )
        lower = squared_norm_sums - 2 * apexes @ self.apexes.T
        upper = lower + 4 * apexes[:, -1:] * self.apexes[:, -1]
        return lower - _TOLERANCE * squared_norm_sums <= (
            upper + _TOLERANCE * squared_norm_sums
        ).min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray, apexes: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid (lowest index on ties), computing exact distances only if several candidates remain."""
        nearest = np.empty(len(points), np.int32)
        chunk_size = max(1, _ELEMENTS_PER_CHUNK // self.points.size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        ):
            is_candidate = self.contenders(apexes[chunk])
            rows, columns = np.nonzero(
                is_candidate & (is_candidate.sum(axis=1, keepdims=True) > 1)
            )
            distances = np.where(is_candidate, 0, np.iinfo(np.int64).max)
            distances[rows, columns] = squared_distances(
                points[chunk][rows], self.points[columns]
            )
            nearest[chunk] = distances.argmin(axis=1)
        return nearest


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances, broadcasting `others` if it is a single point."""
    return _squared_norms(points - others)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _validate_norms(points: np.ndarray) -> None:
    if (_squared_norms(points.astype(np.float64)) > MAX_VECTOR_NORM**2).any():
        raise ValueError(
            "a vector is so long that its squared distances overflow 64 bits; use a smaller scale"
        )
