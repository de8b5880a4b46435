"""Apply a NumPy kernel to the Arrow batches of each partition."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelsift.kernels.arrays import prefetch_batches

Batches = Iterable[pa.RecordBatch]

READ_AHEAD_SETTING = "spark.reelsift.readAheadBytes"
_LOCAL_READ_AHEAD = 128 << 20


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow`, prefetching up to `spark.reelsift.readAheadBytes` of each task's input.

    On some virtual machines the TCP socket to a Python worker hangs indefinitely if the worker writes
    while its own input is backed up. Prefetching decouples reads from writes. It costs memory in
    every worker, so by default it is enabled only for a local session that uses TCP.
    """
    prefetch_bytes = _read_ahead_bytes(df.sparkSession)
    return df.mapInArrow(
        (
            (lambda batches: kernel(prefetch_batches(batches, prefetch_bytes)))
            if prefetch_bytes
            else kernel
        ),
        schema,
    )


def _read_ahead_bytes(spark: SparkSession) -> int:
    uses_tcp = (
        spark.conf.get("spark.python.unix.domain.socket.enabled", "false") != "true"
    )
    default = (
        _LOCAL_READ_AHEAD
        if uses_tcp and spark.sparkContext.master.startswith("local")
        else 0
    )
    return int(spark.conf.get(READ_AHEAD_SETTING, str(default)))
