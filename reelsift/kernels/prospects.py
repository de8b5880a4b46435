"""Selection of the top-scoring users (prospects) for each movie within a single partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.kernels.arrays import to_list_array, to_matrix
from reelsift.kernels.ranking import top_n_per_row
from reelsift.kernels.scores import round_scores

# The struct's field order makes an ascending sort rank prospects by descending rounded score, then by user ID.
PROSPECT_SCHEMA = """
    movie_id bigint, audience_size bigint, prospects array<struct<negated: double, user_id: bigint, score: double>>"""

_SCORES_PER_CHUNK = 1 << 17


def find_top_prospects(
    batches: Iterable[pa.RecordBatch],
    movies: pa.Table,
    width: int,
    n: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with each movie's top `n` users and its count of users scoring at least `threshold`.

    Ties are broken by lower user ID. Users and movies both need a `vector` column. User batches must be
    sorted by `user_id` and list each user's `excluded` movies.
    """
    movie_vectors = to_matrix(movies["vector"], width, np.float64)
    audience_sizes = np.zeros(len(movies), np.int64)
    top_scores = np.full((len(movies), n), -np.inf)
    top_ids = np.zeros((len(movies), n), np.int64)
    for batch in filter(len, batches):
        user_vectors = to_matrix(batch["vector"], width, np.float64)
        user_ids = batch["user_id"].to_numpy()
        excluded_movie_idx = pc.index_in(
            pc.list_flatten(batch["excluded"]), movies["movie_id"]
        ).to_numpy()
        order = np.argsort(excluded_movie_idx)
        excluded_movie_idx = excluded_movie_idx[order]
        excluded_user_idx = pc.list_parent_indices(batch["excluded"]).to_numpy()[order]
        chunk_size = max(1, _SCORES_PER_CHUNK // (n + len(user_vectors)))
        for start in range(0, len(movies), chunk_size):
            chunk = slice(start, start + chunk_size)
            exclusions = slice(
                *np.searchsorted(excluded_movie_idx, [start, start + chunk_size])
            )
            # Put the running top n first: their user IDs are lower than this batch's, so they take precedence on ties.
            scores = np.hstack(
                [top_scores[chunk], movie_vectors[chunk] @ user_vectors.T]
            )
            scores[
                excluded_movie_idx[exclusions] - start,
                n + excluded_user_idx[exclusions],
            ] = -np.inf
            rounded_scores = round_scores(scores.copy())
            audience_sizes[chunk] += np.count_nonzero(
                rounded_scores[:, n:] >= threshold, axis=1
            )
            top_idx, _ = top_n_per_row(rounded_scores, n)
            previous_ids = np.take_along_axis(
                top_ids[chunk], np.minimum(top_idx, n - 1), axis=1
            )
            top_ids[chunk] = np.where(
                top_idx < n, previous_ids, user_ids[np.maximum(top_idx - n, 0)]
            )
            top_scores[chunk] = np.take_along_axis(scores, top_idx, axis=1)

    valid_mask = top_scores > -np.inf
    fields = {
        "negated": -round_scores(top_scores[valid_mask]),
        "user_id": top_ids[valid_mask],
        "score": top_scores[valid_mask],
    }
    prospects = to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        valid_mask.sum(axis=1),
    )
    yield pa.record_batch(
        {
            "movie_id": movies["movie_id"].to_numpy(),
            "audience_size": audience_sizes,
            "prospects": prospects,
        }
    )
