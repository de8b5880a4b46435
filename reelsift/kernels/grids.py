"""Helpers for running a `ridge` step for several models at once. The `model` column identifies each row's model."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc

from reelsift.kernels.ridge import RidgeSpec

TermStep = Callable[[Iterable[pa.RecordBatch], RidgeSpec], Iterator[pa.RecordBatch]]
BlockStep = Callable[[pa.Table, pa.Table, RidgeSpec], pa.Table]


def apply_step_per_model(
    step: TermStep, batches: Iterable[pa.RecordBatch], forms: Sequence[RidgeSpec]
) -> Iterator[pa.RecordBatch]:
    """Stream each model's terms through `step` with that model's `RidgeSpec`. The input must be sorted by model."""
    parts = (part for batch in batches for part in _split_by_model(batch))
    for model, model_parts in groupby(parts, key=lambda part: part[0]):
        for result in step((terms for _, terms in model_parts), forms[model]):
            yield _with_model_column(result, model)


def on_block(
    step: BlockStep, ratings: pa.Table, movies: pa.Table, forms: Sequence[RidgeSpec]
) -> pa.Table:
    """Apply `step` to each model's `movies`, sharing one copy of the block's `ratings` across models."""
    return pa.concat_tables(
        _with_model_column(step(ratings, model_movies, forms[model]), model)
        for model, model_movies in _split_by_model(movies)
    )


def _split_by_model(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for model in pc.unique(rows["model"]):
        yield model.as_py(), rows.drop_columns("model").filter(
            pc.equal(rows["model"], model)
        )


def _with_model_column(
    rows: pa.Table | pa.RecordBatch, model: int
) -> pa.Table | pa.RecordBatch:
    return rows.append_column(
        "model", pa.repeat(pa.scalar(model, pa.int32()), len(rows))
    )
