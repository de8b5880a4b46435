"""Kernels for a training pass over one *lane*: a partition of packed rating blocks processed by a single task.

Blocks are unpacked one at a time, and each movie's Gram matrix is accumulated across them. A lane's
output size therefore depends on its distinct movies rather than on its number of ratings.
"""

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.kernels.arrays import chunks
from reelsift.kernels.ridge import (
    Regressions,
    RidgeSpec,
    solutions,
    build_summed_terms,
    to_weight_matrix,
)

BLOCK_SCHEMA = (
    "block int, movie_ids array<bigint>, movie_counts array<bigint>, ratings binary"
)

_PAIRS_PER_CHUNK = 1024


class Block(NamedTuple):
    """An unpacked block of ratings.

    For each rating, `raters` indexes into `user_ids` and `rated` indexes into `movies`, which holds
    row indices into the lane's movie table.
    """

    user_ids: np.ndarray
    movies: np.ndarray
    raters: np.ndarray
    rated: np.ndarray
    deviations: np.ndarray

    def user_regressions(
        self, movie_weights: np.ndarray, form: RidgeSpec
    ) -> Regressions:
        return Regressions.of_places(
            form,
            self.user_ids,
            self.raters,
            self.deviations,
            self.rated,
            movie_weights[self.movies],
        )

    def of_users(self, user_ids: np.ndarray) -> "Block":
        user_mask = np.isin(self.user_ids, user_ids)
        rating_mask = user_mask[self.raters]
        new_user_idx = np.cumsum(user_mask) - 1
        user_idx = new_user_idx[self.raters[rating_mask]]
        return Block(
            self.user_ids[user_mask],
            self.movies,
            user_idx,
            self.rated[rating_mask],
            self.deviations[rating_mask],
        )


def pack_block(ratings: pa.Table) -> pa.Table:
    """Serialize a block's ratings into one row, sorted, dictionary-encoded and downcast once for all passes."""
    ratings = ratings.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user_ids, user_counts = np.unique(ratings["user_id"].to_numpy(), return_counts=True)
    movie_ids, movie_idx, movie_counts = np.unique(
        ratings["movie_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    deviations, deviation_idx = np.unique(
        ratings["deviation"].to_numpy(), return_inverse=True
    )
    packed = BytesIO()
    np.savez(
        packed,
        user_ids,
        deviations,
        *map(_downcast, (user_counts, movie_idx, deviation_idx))
    )
    row = {
        "movie_ids": [movie_ids],
        "movie_counts": [movie_counts],
        "ratings": [packed.getvalue()],
    }
    return pa.table({"block": ratings["block"][:1], **row})


def solve_lane_users(blocks: pa.Table, movies: pa.Table, form: RidgeSpec) -> pa.Table:
    """Solve for user weights given the rated `movies`. All of a user's ratings must be in the same block."""
    weights = to_weight_matrix(movies, form)
    return pa.Table.from_batches(
        solutions(block.user_regressions(weights, form))
        for block in _unpack_blocks(blocks, movies)
    )


def solve_asked_users(blocks: pa.Table, sent: pa.Table, form: RidgeSpec) -> pa.Table:
    """Like `solve_lane_users`, but only for requested users. Each row of `sent` holds a `user_id` or a movie."""
    movies = sent.filter(sent["movie_id"].is_valid())
    requested_ids = sent["user_id"].drop_null().to_numpy()
    weights = to_weight_matrix(movies, form)
    filtered_blocks = (
        block.of_users(requested_ids) for block in _unpack_blocks(blocks, movies)
    )
    return pa.Table.from_batches(
        solutions(block.user_regressions(weights, form)) for block in filtered_blocks
    )


def predict_lane_pairs(blocks: pa.Table, sent: pa.Table, form: RidgeSpec) -> pa.Table:
    """Solve for user weights with `solve_lane_users` and return only the prediction for each `pair`.

    Each row of `sent` holds either a pair or a movie. The predicted `deviation` is the sum of both
    biases and the dot product. Unknown IDs get zero weights.
    """
    movies = sent.filter(sent["pair"].is_null())
    pairs = sent["pair"].drop_null()
    users = (
        solve_lane_users(blocks, movies, form) if len(blocks) and len(pairs) else None
    )

    def lookup_weights(
        table: pa.Table | None, key: str, pair_key: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix with a trailing zero row, and each pair's row index (-1 if unknown)."""
        zero_row = np.zeros((1, form.width - 1), form.dtype)
        if not table:
            return zero_row, np.full(len(pairs), -1)
        row_idx = pc.index_in(
            pc.struct_field(pairs, pair_key).cast(pa.int64()),
            table[key].cast(pa.int64()),
        )
        return (
            np.vstack([to_weight_matrix(table, form), zero_row]),
            row_idx.fill_null(-1).to_numpy(),
        )

    (user_weights, user_idx), (movie_weights, movie_idx) = lookup_weights(
        users, "id", "user_id"
    ), lookup_weights(movies, "movie_id", "movie_id")
    deviations = np.empty(len(pairs))
    for chunk in chunks(np.arange(len(pairs)), _PAIRS_PER_CHUNK):
        user_rows = user_weights[user_idx[chunk]].astype(np.float64)
        movie_rows = movie_weights[movie_idx[chunk]].astype(np.float64)
        deviations[chunk] = (
            user_rows[:, 0]
            + movie_rows[:, 0]
            + np.einsum("ij,ij->i", user_rows[:, 1:], movie_rows[:, 1:])
        )
    return pa.table(
        {
            "pair": pairs,
            "deviation": deviations,
            "user_known": user_idx >= 0,
            "movie_known": movie_idx >= 0,
        }
    )


def lane_movie_terms(blocks: pa.Table, movies: pa.Table, form: RidgeSpec) -> pa.Table:
    """Solve for user weights as in `solve_lane_users` and return only the lane's regression terms for each movie."""
    movie_ids = movies["movie_id"].to_numpy().astype(np.int64)
    weights = to_weight_matrix(movies, form)
    counts = np.bincount(
        _lookup_movie_indices(blocks, movies), pc.list_flatten(blocks["movie_counts"])
    ).astype(np.int64)
    is_summed = counts > form.max_listed
    summed_idx = np.flatnonzero(is_summed)
    gram_idx = np.cumsum(is_summed) - 1
    gram_sums = np.zeros(
        (len(summed_idx), form.width * (form.width + 1) // 2), form.dtype
    )
    terms = []
    for block in _unpack_blocks(blocks, movies):
        user_weights = block.user_regressions(weights, form).solve()
        movie_regressions = Regressions.of_places(
            form,
            movie_ids[block.movies],
            block.rated,
            block.deviations,
            block.raters,
            user_weights,
        )
        terms += movie_regressions.listed_terms(
            np.flatnonzero(~is_summed[block.movies])
        )
        for local_idx in np.flatnonzero(is_summed[block.movies]):
            gram_sums[gram_idx[block.movies[local_idx]]] += movie_regressions.triangle(
                local_idx
            )
    return pa.Table.from_batches(
        [
            *terms,
            *build_summed_terms(movie_ids[summed_idx], counts[summed_idx], gram_sums),
        ]
    )


def _unpack_blocks(blocks: pa.Table, movies: pa.Table) -> Iterator[Block]:
    end_offsets = np.cumsum(pc.list_value_length(blocks["movie_ids"]))
    for row_idx, packed in zip(
        np.split(_lookup_movie_indices(blocks, movies), end_offsets), blocks["ratings"]
    ):
        user_ids, deviations, user_counts, movie_idx, deviation_idx = np.load(
            BytesIO(packed.as_buffer())
        ).values()
        yield Block(
            user_ids,
            row_idx,
            np.repeat(np.arange(len(user_ids)), user_counts),
            movie_idx,
            deviations[deviation_idx],
        )


def _lookup_movie_indices(blocks: pa.Table, movies: pa.Table) -> np.ndarray:
    return pc.index_in(
        pc.list_flatten(blocks["movie_ids"]), movies["movie_id"]
    ).to_numpy()


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))
