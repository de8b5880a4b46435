"""Approximate top-n movie search that probes only the most promising vector clusters for each query."""

import numpy as np
import pyarrow as pa

from reelsift.kernels.ranking import MovieIndex, top_n_per_row
from reelsift.kernels.scores import Scorer

_MIN_CLUSTER_SIZE = 32
_QUERIES_PER_PILOT = 64
_QUERIES_PER_CHUNK = 1024


class ClusteredIndex(MovieIndex):
    """An approximate `MovieIndex` with a target `recall`, for scores that increase with the dot product.

    Distinct vectors are partitioned into equal-sized clusters, which each query probes in descending
    order of expected maximum score. For each chunk of queries, a pilot sample is scored exhaustively to
    estimate the number of probes needed. If that is at least half the clusters, exact search is used.
    """

    def __init__(
        self,
        movie_ids: pa.ChunkedArray,
        vectors: pa.ChunkedArray,
        width: int,
        score: Scorer,
        recall: float,
    ):
        super().__init__(movie_ids, vectors, width, score)
        self._recall = recall
        self._chunk_size = _QUERIES_PER_CHUNK
        self._clusters = None

    def _form_clusters(self, queries: np.ndarray) -> None:
        """Cluster movies that score similarly for `queries`, using an upper score estimate as an extra dimension."""
        scaled_vectors = (self._vectors - self._vectors.mean(axis=0)) * queries.std(
            axis=0
        )
        upper_scores = self._vectors @ queries.mean(axis=0) + 2 * np.linalg.norm(
            scaled_vectors, axis=1
        )
        cluster_size = max(_MIN_CLUSTER_SIZE, int(len(self._vectors) ** 0.5 / 2))
        order = _bisect_on_principal_axis(
            np.column_stack([scaled_vectors, 2 * upper_scores]),
            np.arange(len(self._vectors)),
            cluster_size,
        )
        # Pad the last cluster by repeating its last member. `_scores_in` masks out the padding.
        self._n_padding = -len(order) % cluster_size
        self._clusters = np.append(order, order[-1:].repeat(self._n_padding)).reshape(
            -1, cluster_size
        )
        self._clustered = self._vectors[self._clusters]
        self._means = self._clustered.mean(axis=1)
        # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above the mean.
        self._spreads = 2 * np.log(cluster_size) * self._clustered.var(axis=1)

    def _leading_groups(
        self, queries: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._clusters is None:
            self._form_clusters(queries)
        n_clusters, cluster_size = self._clusters.shape
        probes = np.argsort(
            -(queries @ self._means.T + np.sqrt(queries**2 @ self._spreads.T)), axis=1
        )
        pilot = slice(None, None, max(1, len(queries) // _QUERIES_PER_PILOT))
        n_probes = max(
            self._probes_needed(queries[pilot], probes[pilot], n),
            -(-(n + self._n_padding) // cluster_size),
        )
        if 2 * n_probes >= n_clusters:
            return super()._leading_groups(queries, n)

        probes = probes[:, :n_probes].ravel()
        scores = np.empty((len(probes), cluster_size))
        probes_by_cluster = np.split(
            np.argsort(probes), np.cumsum(np.bincount(probes))[:-1]
        )
        for cluster, probe_idx in enumerate(probes_by_cluster):
            scores[probe_idx] = self._scores_in(cluster, queries[probe_idx // n_probes])
        top_idx, top_scores = top_n_per_row(scores.reshape(len(queries), -1), n)
        clusters = np.take_along_axis(
            probes.reshape(len(queries), -1), top_idx // cluster_size, axis=1
        )
        return self._clusters[clusters, top_idx % cluster_size], top_scores

    def _probes_needed(self, queries: np.ndarray, probes: np.ndarray, n: int) -> int:
        """Return the fewest probes that reach the target mean recall@n. Ties with the nth score count as hits."""
        scores = np.stack(
            [
                self._scores_in(cluster, queries)
                for cluster in range(len(self._clusters))
            ],
            axis=1,
        )
        cutoffs = np.partition(scores.reshape(len(queries), -1), -n, axis=1)[:, -n]
        n_hits = np.take_along_axis(
            (scores >= cutoffs[:, None, None]).sum(axis=2), probes, axis=1
        )
        return (
            int(
                np.searchsorted(
                    np.minimum(n_hits.cumsum(axis=1), n).mean(axis=0), self._recall * n
                )
            )
            + 1
        )

    def _scores_in(self, cluster: int, queries: np.ndarray) -> np.ndarray:
        scores = self._score(queries, self._clustered[cluster])
        if cluster == len(self._clusters) - 1:
            scores[:, scores.shape[1] - self._n_padding :] = -np.inf
        return scores


def _bisect_on_principal_axis(
    vectors: np.ndarray, indices: np.ndarray, cluster_size: int
) -> np.ndarray:
    """Order `indices` into compact runs of `cluster_size` by recursively bisecting on the first principal component."""
    if len(indices) <= cluster_size:
        return indices
    centred = vectors[indices] - vectors[indices].mean(axis=0)
    indices = indices[
        np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
    ]
    mid = -(-len(indices) // cluster_size) // 2 * cluster_size
    return np.append(
        _bisect_on_principal_axis(vectors, indices[:mid], cluster_size),
        _bisect_on_principal_axis(vectors, indices[mid:], cluster_size),
    )
