"""Deduplication to the latest rating per user-movie pair, within a batch and in streaming state."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.stateful_processor import (
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

ROW_SCHEMA = "user_id bigint, movie_id bigint, seq bigint, rating double"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, old_rating double"
KEY_SCHEMA = "users bigint, movies bigint"
STATE_SCHEMA = "rows binary"

# Pairs whose IDs differ only in these low-order bits share a state key. This avoids a state lookup per
# pair and caps each key's state at 8 MB, regardless of how many movies a user rates.
USER_BITS = 5
MOVIE_BITS = 13

_ROW = np.dtype(
    [("user_id", "<i8"), ("movie_id", "<i8"), ("seq", "<i8"), ("rating", "<f8")]
)


def newest_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch independently, keeping the row with the highest `seq` per user-movie pair."""
    for batch in filter(len, batches):
        yield batch.take(
            _find_latest_per_pair(
                *(batch[name].to_numpy() for name in ("user_id", "movie_id", "seq"))
            )[0]
        )


class NewestRatings(StatefulProcessor):
    """Runs `upsert_ratings_state` on each group. All rows that share a state key must be in the same group."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getMapState("newest", KEY_SCHEMA, STATE_SCHEMA)

    def handleInputRows(
        self, grouping_key: tuple, pdfs: Iterator[pd.DataFrame], _: TimerValues
    ) -> Iterator[pd.DataFrame]:
        return upsert_ratings_state(pdfs, self._state)


def upsert_ratings_state(
    pdfs: Iterable[pd.DataFrame], state: MapState
) -> Iterator[pd.DataFrame]:
    """Upsert new or more recent ratings into the state, and emit them with the `old_rating` they replace.

    Only the state keys present in the input are read, one at a time.
    """
    for pdf in pdfs:
        incoming_rows = np.asarray(
            np.rec.fromarrays([pdf[name].to_numpy() for name in _ROW.names], _ROW)
        )
        changes = [
            _merge_into_state(key_rows, key, state)
            for key, key_rows in _group_by_state_key(incoming_rows)
        ]
        rows, old_ratings = map(np.concatenate, zip(*changes))
        yield pd.DataFrame(
            {name: rows[name] for name in _ROW.names} | {"old_rating": old_ratings}
        )


def _group_by_state_key(
    rows: np.ndarray,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    user_buckets = rows["user_id"] >> USER_BITS
    movie_buckets = rows["movie_id"] >> MOVIE_BITS
    order = np.lexsort((movie_buckets, user_buckets))
    for group_idx in np.split(
        order,
        np.flatnonzero(_is_run_start(user_buckets[order], movie_buckets[order]))[1:],
    ):
        yield (int(user_buckets[group_idx[0]]), int(movie_buckets[group_idx[0]])), rows[
            group_idx
        ]


def _merge_into_state(
    incoming_rows: np.ndarray, key: tuple[int, int], state: MapState
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one key's rows into its state. Return the upserted rows and their previous ratings (NaN for inserts)."""
    state_value = state.getValue(key)
    existing_rows = np.frombuffer(state_value[0] if state_value else b"", _ROW)
    n_existing = len(existing_rows)
    rows = np.concatenate([existing_rows, incoming_rows])
    latest_idx, pair_idx = _find_latest_per_pair(
        rows["user_id"], rows["movie_id"], rows["seq"]
    )
    old_ratings = np.full(len(latest_idx), np.nan)
    old_ratings[pair_idx[:n_existing]] = rows["rating"][:n_existing]
    rows = rows[latest_idx]
    is_new = latest_idx >= n_existing
    state.updateValue(key, (rows.tobytes(),))
    return rows[is_new], old_ratings[is_new]


def _find_latest_per_pair(
    user_ids: np.ndarray, movie_ids: np.ndarray, seqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each pair's row with the highest `seq` (the first on ties), and each row's pair index."""
    order = np.lexsort((~seqs, movie_ids, user_ids))
    is_pair_start = _is_run_start(user_ids[order], movie_ids[order])
    pair_idx = np.empty(len(order), np.int64)
    pair_idx[order] = np.cumsum(is_pair_start) - 1
    return order[is_pair_start], pair_idx


def _is_run_start(user_keys: np.ndarray, movie_keys: np.ndarray) -> np.ndarray:
    return np.append(True, (np.diff(user_keys) != 0) | (np.diff(movie_keys) != 0))
