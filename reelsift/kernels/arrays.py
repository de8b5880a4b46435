"""Helpers for converting between Arrow and NumPy arrays and for indexing contiguous runs of rows."""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def prefetch_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer batches, yielding them in order once the buffer exceeds `max_bytes` or the input is exhausted."""
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > max_bytes:
            buffered_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null list."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(list_array) - list_array.null_count, width
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(run_start_offsets(lengths), lengths)


def chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Split `values` into consecutive views of up to `size` elements. A `size` below 1 is treated as 1."""
    size = max(size, 1)
    return [values[start : start + size] for start in range(0, len(values), size)]
