"""Exact top-N movie ranking for a batch of users, using one matrix multiplication per chunk of users."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.kernels.arrays import (
    chunks,
    positions_in_runs,
    run_start_offsets,
    to_list_array,
    to_matrix,
)
from reelsift.kernels.scores import Scorer

# Number of scores computed at once, sized to fit in the CPU cache.
_SCORES_PER_CHUNK = 1 << 17
_MIN_QUERIES_PER_CHUNK = 32


class MovieIndex:
    """Search index that groups movies with identical vectors, so each distinct vector is scored once.

    A movie's *position* is its index when sorted by id. Groups are ordered by their lowest position, so the
    top `n` movies (ties broken by lower id) are always in the top `n` groups (ties broken by earlier group).
    """

    def __init__(
        self,
        movie_ids: pa.ChunkedArray,
        vectors: pa.ChunkedArray,
        width: int,
        score: Scorer,
    ):
        id_order = np.argsort(movie_ids.to_numpy())
        matrix = to_matrix(vectors, width, np.float64)[id_order]
        rows_as_bytes = matrix.view(f"V{width * matrix.itemsize}").ravel()
        _, first_positions, groups = np.unique(
            rows_as_bytes, return_index=True, return_inverse=True
        )
        representatives = first_positions[groups]
        unique_positions, self._sizes = np.unique(representatives, return_counts=True)
        self._ids = movie_ids.to_numpy()[id_order]
        self._members = np.argsort(representatives, kind="stable")
        self._starts = run_start_offsets(self._sizes)
        self._vectors = matrix[unique_positions]
        self._score = score
        self._scored_together = max(
            _SCORES_PER_CHUNK // max(len(self._sizes), 1), _MIN_QUERIES_PER_CHUNK
        )
        self._chunk_size = self._scored_together

    def best(
        self, vectors: pa.Array, lengths: pa.Array, excluded: pa.Array
    ) -> pa.ListArray:
        """Return each query's top `(movie_id, score)` pairs by descending score, omitting its `excluded` movies.

        Excluded movies must be in the index. A query with a null vector gets an empty list.
        """
        n_movies = len(self._ids)
        has_vector = vectors.is_valid().to_numpy(zero_copy_only=False)
        queries = np.zeros((len(vectors), self._vectors.shape[1]))
        queries[has_vector] = to_matrix(vectors, queries.shape[1], np.float64)

        excluded_keys = self._pair_codes(excluded)
        n_excluded = np.bincount(
            excluded_keys // max(n_movies, 1), minlength=len(queries)
        )
        n_results = np.clip(lengths.to_numpy() * has_vector, 0, n_movies - n_excluded)
        depths = n_results + n_excluded

        offsets = run_start_offsets(n_results)
        movie_ids = np.empty(n_results.sum(), np.int64)
        scores = np.empty(n_results.sum())
        excluded_keys = np.append(excluded_keys, np.iinfo(np.int64).max)
        # Each chunk is searched to the maximum depth of its queries, so batch queries of similar depth together.
        depth_order = np.argsort(depths, kind="stable")
        for chunk in self._chunks(depth_order[n_results[depth_order] > 0], depths):
            rows, positions, candidate_scores = self._leading_movies(
                queries[chunk], depths[chunk]
            )
            keys = chunk[rows] * n_movies + positions
            allowed = np.flatnonzero(
                excluded_keys[np.searchsorted(excluded_keys, keys)] != keys
            )
            allowed_offsets = run_start_offsets(
                np.bincount(rows[allowed], minlength=len(chunk))
            )
            ranks = positions_in_runs(n_results[chunk])
            selected = allowed[np.repeat(allowed_offsets, n_results[chunk]) + ranks]
            out_indices = np.repeat(offsets[chunk], n_results[chunk]) + ranks
            movie_ids[out_indices], scores[out_indices] = (
                self._ids[positions[selected]],
                candidate_scores[selected],
            )
        return to_list_array(
            pa.StructArray.from_arrays([movie_ids, scores], ["movie_id", "score"]),
            n_results,
        )

    def _chunks(
        self, depth_order: np.ndarray, depths: np.ndarray
    ) -> Iterator[np.ndarray]:
        for chunk in chunks(depth_order, self._chunk_size):
            yield from chunks(
                chunk,
                max(_SCORES_PER_CHUNK // depths[chunk[-1]], self._scored_together),
            )

    def _pair_codes(self, movie_lists: pa.Array) -> np.ndarray:
        """Encode (query, movie) pairs as sorted, deduplicated keys of the form `query * n_movies + position`."""
        query_indices = pc.list_parent_indices(movie_lists).to_numpy()
        positions = np.searchsorted(self._ids, pc.list_flatten(movie_lists).to_numpy())
        keys = np.sort(query_indices * len(self._ids) + positions)
        return keys[np.diff(keys, prepend=-1) > 0]

    def _leading_movies(
        self, queries: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(query, position, score)` arrays in rank order. Each query's first `depth` entries are exact."""
        n_groups = min(depths.max(), len(self._sizes))
        groups, scores = self._leading_groups(queries, n_groups)

        # Groups with equal scores form a tier. Any of them may fill the slots that remain after higher tiers.
        is_tier_start = np.diff(scores, axis=1, prepend=np.inf) != 0
        sizes = self._sizes[groups]
        n_in_higher_tiers = np.maximum.accumulate(
            (np.cumsum(sizes, axis=1) - sizes) * is_tier_start, axis=1
        )
        n_candidates = np.clip(depths[:, None] - n_in_higher_tiers, 0, sizes).ravel()

        indices = np.repeat(np.arange(n_candidates.size), n_candidates)
        positions = self._members[
            self._starts[groups.ravel()[indices]] + positions_in_runs(n_candidates)
        ]
        tier_offsets = np.cumsum(is_tier_start)[indices] * len(self._ids)
        return (
            indices // n_groups,
            np.sort(tier_offsets + positions) - tier_offsets,
            scores.ravel()[indices],
        )

    def _leading_groups(
        self, queries: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `n` groups and their scores, by descending score."""
        parts = (
            top_n_per_row(self._score(part, self._vectors), n)
            for part in chunks(queries, self._scored_together)
        )
        groups, scores = map(np.concatenate, zip(*parts))
        return groups, scores


@dataclass(frozen=True)
class TopNRecommender:
    """Maps query batches to their `keep` columns plus one recommendation list per name in `indexes`.

    For each name, the movies table must have a vector column of that name. Queries must have `<name>_vector`,
    `<name>_length`, and a column of movies to exclude, given by `excluded[name]`.
    """

    keep: list[str]
    indexes: dict[str, Callable[[pa.ChunkedArray, pa.ChunkedArray], MovieIndex]]
    excluded: dict[str, str]

    def lists(
        self, queries: Iterable[pa.RecordBatch], movies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        indexes = {
            name: build(movies["movie_id"], movies[name])
            for name, build in self.indexes.items()
        }
        for batch in queries:
            columns = {name: batch[name] for name in self.keep}
            for name, index in indexes.items():
                columns[name] = index.best(
                    batch[f"{name}_vector"],
                    batch[f"{name}_length"],
                    batch[self.excluded[name]],
                )
            yield pa.record_batch(columns)

    def lists_for_block(self, queries: pa.Table, movies: pa.Table) -> pa.Table:
        """Apply `lists` to a table of queries. Empty input returns an empty table with the output schema."""
        batch = pa.record_batch(
            {name: queries[name].combine_chunks() for name in queries.column_names}
        )
        return pa.Table.from_batches(self.lists([batch], movies))


def top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `n` scores, descending, breaking ties by lower column."""
    n_rows, n_columns = scores.shape
    cutoffs = np.partition(scores, n_columns - n, axis=1)[:, n_columns - n]
    indices = np.flatnonzero(scores >= cutoffs[:, None])

    rows = indices // n_columns
    tied = np.flatnonzero(scores.ravel()[indices] == cutoffs[rows])
    n_tied = np.bincount(rows[tied], minlength=n_rows)
    max_tied = n - (np.bincount(rows, minlength=n_rows) - n_tied)
    indices = np.delete(
        indices, tied[positions_in_runs(n_tied) >= max_tied[rows[tied]]]
    ).reshape(n_rows, n)

    indices = np.take_along_axis(
        indices, np.argsort(-scores.ravel()[indices], axis=1, kind="stable"), axis=1
    )
    return indices % n_columns, scores.ravel()[indices]
