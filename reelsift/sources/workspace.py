"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.files import SharedPath

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `working_tables` contexts and the original shuffle cleanup setting.
_ACTIVE_CLEANUP_CONTEXTS: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_CLEANUP_CONTEXTS_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/reelsift/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory that is deleted when the application exits."""
    folder = make_unique_path(spark, "scratch")
    SharedPath(spark, folder).make_temporary_folder()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back, so that it is computed only once.

    Downstream steps benefit from column pruning, and joins are planned with the table's actual size.
    """
    return _write_and_read(rows, f"{create_temp_dir(rows.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a job-scoped `materialize` function whose tables are deleted when the context exits.

    Within the context, a step's shuffle files are cleaned up as soon as its table is written, so peak shuffle
    disk usage is that of the largest step rather than the sum of all steps. Contexts may nest or overlap.
    """
    with _enable_shuffle_cleanup(spark), SharedPath(
        spark, make_unique_path(spark, "working")
    ).temporary_folder() as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving partitioning and ordering, and clean up the upstream shuffle files."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so only the last context to exit restores it."""
    with _ACTIVE_CLEANUP_CONTEXTS_LOCK:
        ref_count, original_value = _ACTIVE_CLEANUP_CONTEXTS.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _ACTIVE_CLEANUP_CONTEXTS[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _ACTIVE_CLEANUP_CONTEXTS_LOCK:
            ref_count, original_value = _ACTIVE_CLEANUP_CONTEXTS.pop(spark)
            if ref_count > 1:
                _ACTIVE_CLEANUP_CONTEXTS[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
