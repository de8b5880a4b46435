"""Sort a table of tasks by priority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from reelsift.operators.ordering import number_rows
from reelsift.sources.store import get_output_store
from reelsift.sources.tables import read_table


def priority_sort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number all `orders` by priority, date and key, and publish them in that order as the JSON table `tasks`.

    Priority labels, such as "1-URGENT", sort with the most urgent first. Nulls sort last.
    """
    tasks_df = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderpriority", "o_orderdate"
    )
    sort_cols = [
        asc_nulls_last("o_orderpriority"),
        asc_nulls_last("o_orderdate"),
        "o_orderkey",
    ]
    numbered_df = number_rows(tasks_df, sort_cols, "position").select(
        "position", *tasks_df.columns
    )
    get_output_store(spark, output_dir, "tasks").write("tasks", numbered_df, "json")
    return numbered_df.drop("o_orderdate")
