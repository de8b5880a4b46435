"""Batched solver for many small ridge regressions, one per user or movie.

An *observation* is the row `[1, counterpart factors, target]`, where the counterpart is the other side
of the rating. The *weights* to solve for are `[bias, factors]`. A *term* is a partial aggregate of one
id's observations: the raw rows if there are few, otherwise the fixed-size upper triangle of their Gram matrix.
Terms with the same id can be merged in any order, so a task can pre-aggregate a hot key before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from reelsift.kernels.arrays import chunks, run_start_offsets, to_list_array, to_matrix

TERM_SCHEMA = "id bigint, n_ratings bigint, numbers binary"

# Number of values gathered at once, sized to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 18
_VALUES_PER_BATCH = 1 << 21

# Single-precision weights are quantized to this step. Their products then sum exactly in double precision,
# so the prediction for a user-movie pair is identical regardless of engine or summation order.
WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class RidgeSpec:
    """Dimensions and regularization settings of the regressions.

    The L2 penalty on an id's factors is `per_rating` times its rating count. The penalty on its bias
    is `bias_penalty`, which defaults to the factor penalty.
    """

    n_factors: int
    per_rating: float
    bias_penalty: float | None = None
    dtype: type = np.float32

    @property
    def width(self) -> int:
        return self.n_factors + 2

    @property
    def max_listed(self) -> int:
        """Maximum number of raw rows that take less space than the upper triangle of their Gram matrix."""
        return self.width // 2

    def penalties(self, n_ratings: int) -> tuple[float, float]:
        """Return the L2 penalties for the bias and for each factor."""
        factor_penalty = self.per_rating * int(n_ratings)
        return self.bias_penalty or factor_penalty, factor_penalty


@dataclass
class Regressions:
    """One regression per id in `ids`, each with `n_listed` consecutive raw rows that `fetch` returns by position.

    `summed` maps an index into `ids` to the Gram triangle of any pre-aggregated rows. `n_ratings` counts both kinds.
    """

    form: RidgeSpec
    ids: np.ndarray
    n_ratings: np.ndarray
    n_listed: np.ndarray
    fetch: Callable[[np.ndarray], np.ndarray]
    summed: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        self._starts = run_start_offsets(self.n_listed)
        rows, columns = np.triu_indices(self.form.width)
        self._triangle = rows * self.form.width + columns
        self._square = np.empty((self.form.width, self.form.width), np.intp)
        self._square[rows, columns] = self._square[columns, rows] = np.arange(len(rows))

    @classmethod
    def of_ratings(
        cls,
        form: RidgeSpec,
        ids: np.ndarray,
        deviations: np.ndarray,
        other_rows: np.ndarray,
        other_weights: np.ndarray,
    ) -> "Regressions":
        """Build from each rating's id, deviation from the mean, and counterpart row index into `other_weights`."""
        return cls.of_places(
            form,
            *np.unique(ids, return_inverse=True),
            deviations,
            other_rows,
            other_weights
        )

    @classmethod
    def of_places(
        cls,
        form: RidgeSpec,
        ids: np.ndarray,
        id_indices: np.ndarray,
        deviations: np.ndarray,
        other_rows: np.ndarray,
        other_weights: np.ndarray,
    ) -> "Regressions":
        """Like `of_ratings`, but `ids` is distinct and `id_indices` gives each rating's index into it."""
        id_order = np.argsort(id_indices, kind="stable")
        other_rows = other_rows[id_order]
        targets = deviations[id_order] - other_weights[other_rows, 0]
        features = np.ones((len(other_weights), form.width), form.dtype)
        features[:, 1:-1] = other_weights[:, 1:]

        def fetch(positions: np.ndarray) -> np.ndarray:
            rows = features.take(other_rows[positions], axis=0)
            rows[..., -1] = targets[positions]
            return rows

        counts = np.bincount(id_indices)
        return cls(form, ids, counts, counts, fetch)

    @classmethod
    def of_terms(cls, form: RidgeSpec, terms: pa.Table) -> "Regressions":
        """Build from terms sorted by id."""
        ids, id_indices = np.unique(terms["id"].to_numpy(), return_inverse=True)
        counts = terms["n_ratings"].to_numpy()
        is_raw = counts <= form.max_listed
        row_buffers, triangles = [], {}
        for index, has_rows, payload in zip(
            id_indices.tolist(), is_raw.tolist(), terms["numbers"]
        ):
            if has_rows:
                row_buffers.append(payload.as_buffer())
            else:
                triangles[index] = triangles.get(index, 0) + np.frombuffer(
                    payload.as_buffer(), form.dtype
                )
        rows = np.frombuffer(b"".join(row_buffers), form.dtype).reshape(-1, form.width)
        n_ratings, n_raw = (
            np.bincount(id_indices, part).astype(np.int64)
            for part in (counts, counts * is_raw)
        )
        return cls(
            form,
            ids,
            n_ratings,
            n_raw,
            lambda positions: rows.take(positions, axis=0),
            triangles,
        )

    def terms(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with one term per id."""
        is_raw = self.n_ratings <= self.form.max_listed
        yield from self.listed_terms(np.flatnonzero(is_raw))
        for indices in chunks(
            np.flatnonzero(~is_raw), _VALUES_PER_BATCH // len(self._triangle)
        ):
            triangles = np.stack([self.triangle(index) for index in indices])
            yield from build_summed_terms(
                self.ids[indices], self.n_ratings[indices], triangles
            )

    def listed_terms(self, id_indices: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield raw-row terms for the ids at `id_indices`, which must each have at most `max_listed` ratings."""
        for indices in chunks(id_indices, _VALUES_PER_BATCH // len(self._triangle)):
            counts = self.n_listed[indices]
            positions = np.repeat(
                self._starts[indices] - run_start_offsets(counts), counts
            ) + np.arange(counts.sum())
            yield _build_term_batch(
                self.ids[indices],
                counts,
                self.fetch(positions),
                counts * self.form.width,
            )

    def triangle(self, index: int) -> np.ndarray:
        """Return the upper triangle of the Gram matrix for the id at `index`."""
        return self._gram(index).take(self._triangle)

    def solve(self) -> np.ndarray:
        """Solve all regressions and return one row of weights per id."""
        weights = np.empty((len(self.ids), self.form.width - 1), self.form.dtype)
        use_dual = (self.n_ratings < self.form.width) & (
            self.n_ratings == self.n_listed
        )
        for count in np.unique(self.n_ratings[use_dual]):
            same_count_indices = np.flatnonzero(use_dual & (self.n_ratings == count))
            for indices in chunks(
                same_count_indices, _VALUES_PER_CHUNK // (count * self.form.width)
            ):
                weights[indices] = self._solve_dual(
                    self.fetch(self._starts[indices, None] + np.arange(count))
                )
        for indices in chunks(
            np.flatnonzero(~use_dual), _VALUES_PER_CHUNK // self.form.width**2
        ):
            weights[indices] = self._solve_primal(indices)
        return weights

    def _solve_dual(self, rows: np.ndarray) -> np.ndarray:
        """Solve the dual form (one unknown per rating), which is far cheaper than the primal form for most ids."""
        count = rows.shape[1]
        bias_penalty, factor_penalty = self.form.penalties(count)
        # Rescale the bias column so that a single penalty applies to both the bias and the factors.
        bias_scale = (factor_penalty / bias_penalty) ** 0.5
        rows[..., 0] = bias_scale
        features, targets = rows[..., :-1], rows[..., -1:]
        kernel = features @ features.mT + factor_penalty * np.eye(
            count, dtype=rows.dtype
        )
        weights = (np.linalg.solve(kernel, targets).mT @ features)[:, 0]
        weights[:, 0] *= bias_scale
        return weights

    def _solve_primal(self, indices: np.ndarray) -> np.ndarray:
        grams = np.stack([self._gram(index) for index in indices])
        penalties = np.array(
            [self.form.penalties(count) for count in self.n_ratings[indices]]
        )
        diagonal = np.arange(self.form.width - 1)
        grams[:, diagonal, diagonal] += penalties[:, np.minimum(diagonal, 1)]
        return np.linalg.solve(grams[:, :-1, :-1], grams[:, :-1, -1:])[..., 0]

    def _gram(self, index: int) -> np.ndarray:
        positions = self._starts[index] + np.arange(self.n_listed[index])
        partials = (
            rows.T @ rows
            for rows in map(
                self.fetch, chunks(positions, _VALUES_PER_CHUNK // self.form.width)
            )
        )
        initial = (
            self.summed[index].take(self._square)
            if index in self.summed
            else next(partials)
        )
        return sum(partials, initial)


def build_summed_terms(
    ids: np.ndarray, n_ratings: np.ndarray, triangles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield terms for ids with more than `max_listed` ratings, given one row of `triangles` per id."""
    triangle_size = triangles.shape[1]
    column_chunks = (
        chunks(column, _VALUES_PER_BATCH // triangle_size)
        for column in (ids, n_ratings, triangles)
    )
    for batch_ids, counts, values in zip(*column_chunks):
        yield _build_term_batch(
            batch_ids, counts, values, np.full(len(batch_ids), triangle_size)
        )


def to_weight_matrix(table: pa.Table | pa.RecordBatch, form: RidgeSpec) -> np.ndarray:
    """Stack the `bias` and `factors` columns into one matrix."""
    factors = to_matrix(table["factors"], form.n_factors, form.dtype)
    return np.column_stack([table["bias"].to_numpy().astype(form.dtype), factors])


def solutions(regressions: Regressions) -> pa.RecordBatch:
    """Solve the regressions and return the `id`, `n_ratings`, `bias` and `factors` of each."""
    weights = regressions.solve()
    if weights.dtype == np.float32:
        weights = np.round(weights / WEIGHT_STEP) * WEIGHT_STEP
    return pa.record_batch(
        {
            "id": regressions.ids,
            "n_ratings": regressions.n_ratings,
            "bias": weights[:, 0].astype(np.float64),
            "factors": to_list_array(
                weights[:, 1:].ravel(),
                np.full(len(weights), regressions.form.n_factors),
            ),
        }
    )


def build_terms_from_joined(
    batches: Iterable[pa.RecordBatch], form: RidgeSpec
) -> Iterator[pa.RecordBatch]:
    """Build terms from rows of `id` and `deviation` joined with the counterpart's `bias` and `factors`."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        deviations = batch["deviation"].to_numpy()
        yield from Regressions.of_ratings(
            form, ids, deviations, np.arange(len(ids)), to_weight_matrix(batch, form)
        ).terms()


def solve_terms(
    batches: Iterable[pa.RecordBatch], form: RidgeSpec
) -> Iterator[pa.RecordBatch]:
    """Solve each id's regression from its terms. The input must be sorted by id."""
    return map(solutions, _iter_complete_regressions(batches, form))


def merge_terms(
    batches: Iterable[pa.RecordBatch], form: RidgeSpec
) -> Iterator[pa.RecordBatch]:
    """Merge terms into one per id. The input must be sorted by id."""
    for regressions in _iter_complete_regressions(batches, form):
        yield from regressions.terms()


def _iter_complete_regressions(
    batches: Iterable[pa.RecordBatch], form: RidgeSpec
) -> Iterator[Regressions]:
    """Yield regressions once all their terms are read. An id that spans batches is carried over as one merged term."""
    carryover = []
    for batch in filter(len, batches):
        terms = pa.concat_tables(
            map(pa.table, [*carryover, batch]), promote_options="permissive"
        )
        ids = terms["id"].to_numpy()
        last_id_start = np.searchsorted(ids, ids[-1])
        yield Regressions.of_terms(form, terms[:last_id_start])
        carryover = list(Regressions.of_terms(form, terms[last_id_start:]).terms())
    if carryover:
        yield Regressions.of_terms(form, pa.Table.from_batches(carryover))


def _build_term_batch(
    ids: np.ndarray, n_ratings: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(0, np.cumsum(lengths * values.itemsize)).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
    return pa.record_batch({"id": ids, "n_ratings": n_ratings, "numbers": payloads})
