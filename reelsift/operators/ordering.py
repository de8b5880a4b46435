"""Deduplication, top-N, row numbering and prefix sums that avoid shuffling a whole group or table to one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    spark_partition_id,
    struct,
)

from reelsift.operators.joins import lookup_join, salt_column
from reelsift.operators.sizing import task_count
from reelsift.sources.workspace import Materializer, checkpoint, materialize

SortOrder = Sequence[str | Column]

# Maximum number of run totals to sum in a single task and broadcast. Larger counts are summed recursively.
MAX_RUNS_PER_TASK = 32_768


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str, **overrides: Column
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_col`, which must not be null.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle.
    `overrides` replaces the aggregate for individual columns.
    """
    aggs = {
        name: expr(f"max_by(`{name}`, `{order_col}`)")
        for name in df.columns
        if name not in key
    }
    return df.groupBy(*key).agg(
        *(agg.alias(name) for name, agg in (aggs | overrides).items())
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based `rank`. `order` must be a total order.

    Up to its window group limit threshold, Spark limits each group to `n` rows per task before the shuffle.
    For a larger `n`, a first pass over salted groups has the same effect.
    """

    def take_top_n(input_df: DataFrame, partition_cols: SortOrder) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, [*group_cols, salt_column(df, task_count(df))])
    return take_top_n(df, group_cols).withColumn("rank", col("rank").cast("bigint"))


def rank_in_group(group_cols: Sequence[str], order: SortOrder) -> Column:
    """Return the 1-based row number within each group. Use only on groups already limited to a bounded size."""
    return (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order))
        .cast("bigint")
    )


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Sort globally by `order`, which must be a total order, and add consecutive row numbers as `output_col`."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = sorted_df.withColumns(
        {"run": spark_partition_id(), "row_id": monotonically_increasing_id()}
    )
    max_runs = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_rows_across_runs(
        checkpoint(with_ids), ["run"], output_col, start, max_runs
    )


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 1-based `rank` within its group. The sort is distributed, so groups can be of any size."""
    numbered = number_rows(df, [*group_cols, *order], "number").withColumn(
        "group", struct(*group_cols)
    )
    group_starts = numbered.groupBy("group").agg(F.min("number").alias("first_number"))
    rank = col("number") - col("first_number") + 1
    return lookup_join(numbered, group_starts, "group").select(
        *df.columns, rank.alias("rank")
    )


def number_rows_across_runs(
    df: DataFrame,
    run: Sequence[str],
    output_col: str,
    start: int = 1,
    max_runs: int | None = None,
) -> DataFrame:
    """Convert a `row_id` that is consecutive within each run into a global row number, in `run` order.

    A run is a partition or a file split, and only run sizes are shuffled. Runs are counted unless
    `max_runs` is given. `df` must be materialized, since row ids can change on recomputation.
    """
    run_stats = df.groupBy(*run).agg(
        count("*").alias("size"), F.min("row_id").alias("first_id")
    )
    if max_runs is None:
        max_runs = (run_stats := materialize(run_stats)).count()
    run_starts = add_prefix_sums(
        run_stats, run, {"before": col("size")}, _tasks_for_runs(max_runs)
    )
    offsets = run_starts.select(
        *run, (col("before") - col("first_id") + start).alias("shift")
    )
    with_offsets = df.join(_broadcast_if_small(offsets, max_runs), list(run))
    return with_offsets.withColumn(output_col, col("row_id") + col("shift")).drop(
        *run, "row_id", "shift"
    )


def add_prefix_sums(
    df: DataFrame,
    order: SortOrder,
    values: Mapping[str, Column],
    n_tasks: int | None = None,
    keep: Materializer = materialize,
) -> DataFrame:
    """Add an exclusive prefix sum column for each integer expression in `values`. `order` must be a total order.

    The table is range-partitioned and each task computes the running sums of one partition. Partition
    totals are prefix-summed recursively, so no rows are collected to the driver at any level.
    """
    n_tasks = n_tasks or task_count(df)
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: coalesce(F.sum(value).over(preceding_rows), lit(0))
        for name, value in values.items()
    }
    if n_tasks == 1:
        return (
            df.repartition(1)
            .withColumn("range", spark_partition_id())
            .withColumns(local_sums)
            .drop("range")
        )

    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = keep(
        df.repartitionByRange(n_tasks, *order).withColumn("range", spark_partition_id())
    )
    totals = partitioned.groupBy(col("range").alias("run")).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    offsets = add_prefix_sums(
        totals,
        ["run"],
        {name: col(name) for name in values},
        _tasks_for_runs(n_tasks),
        keep,
    )
    offset_lookup = offsets.select(
        col("run").alias("range"), struct(*values).alias("carried")
    )
    joined = partitioned.join(
        _broadcast_if_small(offset_lookup, n_tasks), "range"
    ).repartitionById(n_tasks, "range")
    return joined.withColumns(
        {name: col("carried")[name] + local_sums[name] for name in values}
    ).drop("range", "carried")


def explode_with_rank(
    df: DataFrame, array_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array of structs into one row per element, with its 1-based `rank` and the struct's fields.

    With `keep_empty`, an empty array produces one row whose rank and fields are null.
    """
    other_cols = [name for name in df.columns if name != array_col]
    # Plain `posexplode` would add a size filter, which makes Spark evaluate the array twice.
    exploded = df.select(
        *other_cols, posexplode_outer(array_col).alias("place", "entry")
    )
    if not keep_empty:
        exploded = exploded.filter("place IS NOT NULL")
    return exploded.select(*other_cols, expr("place + 1L AS rank"), "entry.*")


def _tasks_for_runs(n_runs: int) -> int:
    return max(1, math.ceil(n_runs / MAX_RUNS_PER_TASK))


def _broadcast_if_small(df: DataFrame, max_runs: int) -> DataFrame:
    return broadcast(df) if max_runs <= MAX_RUNS_PER_TASK else df
