"""Vectorised blending of two scored candidate pools per user, over a batch of users."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.kernels.arrays import positions_in_runs, to_list_array
from reelsift.kernels.scores import min_max_scale, round_scores

BLEND_TYPE = (
    "array<struct<movie_id: bigint, cf_norm: double, cb_norm: double, score: double>>"
)


def blend_pools(
    collaborative: pa.Array,
    content: pa.Array,
    lengths: pa.Array,
    cf_weights: pa.Array,
    cb_weights: pa.Array,
) -> pa.Array:
    """Return each row's top movies by the weighted sum of min-max scaled scores, breaking ties by lower ID."""
    cf_pools = _normalize_pools(collaborative)
    cb_pools = _normalize_pools(content)
    valid_mask, movie_ids, norms = (
        np.hstack(matrices) for matrices in zip(cf_pools, cb_pools)
    )

    # Sorting by ID makes a movie's entries from both pools adjacent. Merge both normalized scores into the first.
    id_order = np.lexsort((movie_ids, ~valid_mask))
    valid_mask, movie_ids, norms = (
        np.take_along_axis(matrix, id_order, axis=1)
        for matrix in (valid_mask, movie_ids, norms)
    )
    from_content = id_order >= cf_pools[0].shape[1]
    cf_norms = norms * ~from_content
    cb_norms = norms * from_content
    is_duplicate = valid_mask[:, 1:] & (movie_ids[:, 1:] == movie_ids[:, :-1])
    cb_norms[:, :-1][is_duplicate] = cb_norms[:, 1:][is_duplicate]
    valid_mask[:, 1:][is_duplicate] = False

    scores = round_scores(
        cf_weights.to_numpy()[:, None] * cf_norms
        + cb_weights.to_numpy()[:, None] * cb_norms
    )
    ranking = np.argsort(np.where(valid_mask, -scores, np.inf), axis=1, kind="stable")
    output_lengths = np.minimum(lengths.to_numpy(), valid_mask.sum(axis=1))
    row_idx = np.repeat(np.arange(len(output_lengths)), output_lengths)
    top_idx = row_idx, ranking[row_idx, positions_in_runs(output_lengths)]
    fields = {
        "movie_id": movie_ids,
        "cf_norm": cf_norms,
        "cb_norm": cb_norms,
        "score": scores,
    }
    return to_list_array(
        pa.StructArray.from_arrays(
            [matrix[top_idx] for matrix in fields.values()], list(fields)
        ),
        output_lengths,
    )


def _normalize_pools(pools: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the validity mask, movie IDs and min-max scaled scores as padded matrices with one row per pool."""
    sizes = pc.list_value_length(pools).fill_null(0).to_numpy()
    entries = pc.list_flatten(pools)
    valid_mask = np.arange(sizes.max(initial=0)) < sizes[:, None]
    movie_ids = np.zeros(valid_mask.shape, np.int64)
    scores = np.full(valid_mask.shape, np.nan)
    movie_ids[valid_mask], scores[valid_mask] = (
        entries.field("movie_id").to_numpy(),
        entries.field("score").to_numpy(),
    )
    min_scores, max_scores = (
        ufunc.reduce(scores, axis=1, keepdims=True, initial=np.nan)
        for ufunc in (np.fmin, np.fmax)
    )
    return valid_mask, movie_ids, min_max_scale(scores, min_scores, max_scores)
