"""Helpers for building small summary tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no task to read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def fill_missing_keys(
    summary: DataFrame, key: str, values: Sequence, zeros: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per `key` value in `values`, filling nulls with 0 in the `zeros` columns (default: all)."""
    all_keys = create_local_table(
        summary.sparkSession,
        [[value] for value in values],
        f"{key} {dict(summary.dtypes)[key]}",
    )
    return all_keys.join(summary, key, "left").fillna(0, subset=zeros and list(zeros))
