"""Broadcast and parallelism decisions based on Spark's plan statistics, which are available without running a job."""

from pyspark.sql import DataFrame

_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 128 << 20

# Estimated size of one (id, score) list entry.
_ENTRY_BYTES = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a materialized table, typically an overestimate for a derived one.

    Spark assumes one element per array, so materialize a table with long computed arrays first.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, list_length: int = 0) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Repetitive lists compress too well for file sizes to bound them. So if a stored table has lists
    of up to `list_length` entries, its rows are counted as well.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(rows) <= threshold and (
        not list_length or rows.count() * list_length * _ENTRY_BYTES <= threshold
    )


def task_count(rows: DataFrame) -> int:
    """Choose the number of tasks for a compute-intensive stage.

    The result is at least the default parallelism. Beyond that, it is capped at the shuffle partition
    count unless the source files of `rows` require more tasks.
    """
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution().optimizedPlan()
    size_bytes = estimate_size_bytes(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(size_bytes // _BYTES_PER_TASK, shuffle_partitions),
    )
    if size_bytes <= n_tasks * _MAX_BYTES_PER_TASK:
        return n_tasks
    # Spark estimates a join as the product of its input sizes, so cap the estimate at the total source file size.
    leaves = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        plan.collectLeaves()
    )
    file_bytes = sum(
        int(leaf.stats().sizeInBytes())
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    return max(n_tasks, min(size_bytes, file_bytes) // _MAX_BYTES_PER_TASK)
