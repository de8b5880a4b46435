"""Streaming hash aggregation of `ridge` terms. The input does not need to be sorted."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelsift.kernels.ridge import RidgeSpec

_VALUES_PER_BATCH = 1 << 21


def aggregate_terms(
    batches: Iterable[pa.RecordBatch], specs: Sequence[RidgeSpec]
) -> Iterator[pa.RecordBatch]:
    """Aggregate terms by `id` and `model`, where `model` is an index into `specs`.

    Only one term per key is kept in memory. Results are emitted after all input has been consumed.
    """
    triangle_indices = [
        np.flatnonzero(np.triu(np.ones((spec.width, spec.width)))) for spec in specs
    ]

    def to_gram_triangle(model: int, count: int, values: np.ndarray) -> np.ndarray:
        if count > specs[model].max_listed:
            return values
        rows = values.reshape(count, -1)
        return (rows.T @ rows).take(triangle_indices[model])

    aggregates = {}
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("model", "id", "n_ratings", "numbers")
        )
        for model, entity_id, count, serialized in zip(*columns):
            values = np.frombuffer(serialized, specs[model].dtype)
            prev_count, prev_values = aggregates.get(
                (model, entity_id), (0, values[:0])
            )
            if prev_count + count <= specs[model].max_listed:
                values = np.concatenate([prev_values, values])
            elif prev_count:
                values = to_gram_triangle(
                    model, prev_count, prev_values
                ) + to_gram_triangle(model, count, values)
            aggregates[model, entity_id] = prev_count + count, values

    keys = list(aggregates)
    batch_size = max(1, _VALUES_PER_BATCH // max(map(len, triangle_indices)))
    for start in range(0, len(keys), batch_size):
        batch_keys = keys[start : start + batch_size]
        (models, entity_ids), (counts, sums) = zip(*batch_keys), zip(
            *map(aggregates.pop, batch_keys)
        )
        serialized = [values.tobytes() for values in sums]
        yield pa.record_batch(
            {
                "id": entity_ids,
                "n_ratings": counts,
                "numbers": serialized,
                "model": pa.array(models, pa.int32()),
            }
        )
