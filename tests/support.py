"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelsift.models.factors import FactorModel

# Scores are rounded to nine decimal places, so the two engines may differ by one in the last digit.
TOLERANCE = 2e-9


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def build_model_ctes(connection: duckdb.DuckDBPyConnection, model: FactorModel) -> str:
    """Register a fitted model's factors and return CTEs that shadow the stored model, whose mean is 3.5."""
    connection.register("fitted_users", model.users.toArrow())
    connection.register("fitted_movies", model.movies.toArrow())
    return f"""
        user_factors AS (SELECT user_id, bias + {model.mean}::DOUBLE - 3.5 AS bias, factors FROM fitted_users),
        movie_factors AS (SELECT * FROM fitted_movies)"""


def fetch_first_row(connection: duckdb.DuckDBPyConnection, sql: str) -> tuple:
    return connection.sql(sql).fetchall()[0]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_scalable_plan(result_df: DataFrame) -> None:
    """Assert that the physical plan has no keyless joins or row-at-a-time Python UDFs."""
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = TOLERANCE
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _type_name(kind: pa.DataType) -> str:
    return (
        f"list of {kind.value_type}"
        if pa.types.is_list(kind)
        else str(kind).removeprefix("large_")
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
