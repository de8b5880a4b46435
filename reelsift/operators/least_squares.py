"""Fit a bias and factors for every id on one side of the ratings while holding the other side fixed.

`deviations` are user-movie pairs with their rating's `deviation` from the mean, and `fixed_side` holds
the other side's `bias` and `factors`. An id's ratings are reduced map-side to partial aggregates,
called *terms*, so no task receives all the ratings of a hot id.

When `form` is a list of specs, terms and solutions have a `model` column that indexes into it.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
)

from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.kernels.grids import TermStep, apply_step_per_model
from reelsift.kernels.ridge import (
    TERM_SCHEMA,
    RidgeSpec,
    merge_terms,
    solve_terms,
    build_terms_from_joined,
)
from reelsift.kernels.term_sums import aggregate_terms
from reelsift.operators.batches import map_batches
from reelsift.operators.joins import lookup_join
from reelsift.operators.sizing import task_count
from reelsift.sources.workspace import cached

Forms = RidgeSpec | Sequence[RidgeSpec]

# Approximate maximum number of terms that a task receives for one id.
MAX_FAN_IN = 256


def fit_side(
    deviations: DataFrame, key: str, fixed_side: DataFrame, form: RidgeSpec
) -> DataFrame:
    """Return `n_ratings` and the fitted `bias` and `factors` for each `key`, which is `user_id` or `movie_id`."""
    n_tasks = task_count(deviations)
    return solve_by_id(
        compute_terms_by_join(deviations, key, fixed_side, form),
        key,
        form,
        n_tasks,
        n_tasks,
    )


def compute_terms_by_join(
    deviations: DataFrame, key: str, fixed_side: DataFrame, form: RidgeSpec
) -> DataFrame:
    """Compute each `key`'s terms by joining the ratings to `fixed_side`. Missing biases and factors default to zero."""
    (join_key,) = set(RATING_KEY_COLUMNS) - {key}
    joined = lookup_join(
        deviations, fixed_side.select(join_key, "bias", "factors"), join_key
    ).select(
        col(key).alias("id"),
        "deviation",
        coalesce("bias", lit(0.0)).alias("bias"),
        coalesce("factors", array_repeat(lit(0).cast("float"), form.n_factors)).alias(
            "factors"
        ),
    )
    return map_batches(
        joined, lambda batches: build_terms_from_joined(batches, form), TERM_SCHEMA
    )


@contextmanager
def pooled(terms: DataFrame, form: Forms, n_pools: int) -> Iterator[DataFrame]:
    """Pre-aggregate `terms` into `n_pools` partitions with one term per id each. Use the result inside the context.

    The terms are first computed and cached at full parallelism. Spark then coalesces partitions,
    preferring those on the same host, so only the aggregated terms are shuffled.
    """
    is_single_model = isinstance(form, RidgeSpec)
    specs = [form] if is_single_model else form
    with cached(terms):
        coalesced = (
            terms.withColumn("model", lit(0)) if is_single_model else terms
        ).coalesce(n_pools)
        aggregated = coalesced.mapInArrow(
            lambda batches: aggregate_terms(batches, specs), f"{TERM_SCHEMA}, model int"
        )
        yield aggregated.select(terms.columns)


def tree_reduce_terms(
    terms: DataFrame, form: Forms, n_tasks: int, n_sources: int
) -> DataFrame:
    """Merge the terms from `n_sources` blocks in rounds, until each id has few enough for one task."""
    while n_sources > MAX_FAN_IN:
        n_sources = min(n_tasks, math.ceil(n_sources / MAX_FAN_IN))
        partition_id = pmod(
            pmod(F.hash(*_regression_key(form)), n_tasks)
            + spark_partition_id() % n_sources,
            n_tasks,
        )
        partitioned = (
            terms.withColumn("task", partition_id)
            .repartitionById(n_tasks, "task")
            .drop("task")
        )
        terms = _map_sorted_terms(partitioned, merge_terms, form, TERM_SCHEMA)
    return terms


def solve_by_id(
    terms: DataFrame, key: str, form: Forms, n_tasks: int, n_sources: int
) -> DataFrame:
    """Shuffle the terms from `n_sources` blocks by id and solve each id's ridge regression."""
    partitioned = tree_reduce_terms(terms, form, n_tasks, n_sources).repartition(
        n_tasks, *_regression_key(form)
    )
    schema = solution_schema(form if isinstance(form, RidgeSpec) else form[0])
    return _map_sorted_terms(partitioned, solve_terms, form, schema).withColumnRenamed(
        "id", key
    )


def solution_schema(form: RidgeSpec) -> str:
    element_type = "double" if form.dtype == np.float64 else "float"
    return f"id bigint, n_ratings bigint, bias double, factors array<{element_type}>"


def _regression_key(form: Forms) -> list[str]:
    """Return the key columns that identify which regression a term belongs to."""
    return ["id"] if isinstance(form, RidgeSpec) else ["model", "id"]


def _map_sorted_terms(
    terms: DataFrame, kernel: TermStep, form: Forms, schema: str
) -> DataFrame:
    terms = terms.sortWithinPartitions(*_regression_key(form))
    if isinstance(form, RidgeSpec):
        return map_batches(terms, lambda batches: kernel(batches, form), schema)
    return map_batches(
        terms,
        lambda batches: apply_step_per_model(kernel, batches, form),
        f"{schema}, model int",
    )
