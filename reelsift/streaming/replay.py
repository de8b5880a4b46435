"""Replay a stored table as a stream of several micro-batches, with its rows unchanged.

The table is staged once as files in the store's inbox directory, so a restart reads the same files.
"""

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from reelsift.operators.sizing import estimate_size_bytes, task_count
from reelsift.sources.delimited import FileFormat, get_quarantined_lines
from reelsift.sources.files import SharedPath
from reelsift.sources.line_tables import get_unwritable_lines, write_line_files
from reelsift.sources.store import Store, Snapshot

MIN_BATCHES = 3

# A sink holds one micro-batch at a time, so larger tables are split into more batches.
MAX_BATCH_BYTES = 4 << 30


def replay_rows(df: DataFrame, store: Store) -> DataFrame:
    """Replay `df` as a stream, distributing its rows across micro-batches in arbitrary order."""
    n_batches = _estimate_batch_count(df)
    n_files = n_batches * math.ceil(task_count(df) / n_batches)
    reader, inbox_dir = _prepare_file_source(
        store,
        n_batches,
        lambda folder, _: df.repartition(n_files).write.parquet(folder),
    )
    return reader.schema(df.schema).parquet(inbox_dir)


def replay_lines(
    lines_df: DataFrame, file_format: FileFormat, store: Store
) -> DataFrame:
    """Replay a line table as a stream of delimited files in line order. Unwritable lines are quarantined."""
    n_batches = _estimate_batch_count(lines_df)

    def stage_files(folder: str, snapshot: Snapshot) -> None:
        write_line_files(lines_df, folder, min_files=n_batches)
        snapshot.append(
            "quarantine",
            get_quarantined_lines(get_unwritable_lines(lines_df, file_format)),
        )
        # The file source orders files by modification time, but tasks finish in any order, so set the times explicitly.
        inbox_dir = SharedPath(store.spark, folder)
        now = int(time.time())
        for age_seconds, name in enumerate(reversed(inbox_dir.names())):
            (inbox_dir / name).set_modified(1000 * (now - age_seconds))

    return file_format.read_lines(*_prepare_file_source(store, n_batches, stage_files))


def _estimate_batch_count(df: DataFrame) -> int:
    return max(MIN_BATCHES, math.ceil(estimate_size_bytes(df) / MAX_BATCH_BYTES))


def _prepare_file_source(
    store: Store, n_batches: int, stage_files: Callable[[str, Snapshot], None]
) -> tuple[DataStreamReader, str]:
    if "inbox" not in store.latest().notes:
        with store.publish() as snapshot:
            snapshot.notes["inbox"] = f"inbox/{uuid.uuid4().hex}"
            stage_files(f"{store.root}/{snapshot.notes['inbox']}", snapshot)
    inbox_dir = f"{store.root}/{store.latest().notes['inbox']}"
    files_per_batch = max(
        1, math.ceil(len(SharedPath(store.spark, inbox_dir).names()) / n_batches)
    )
    return (
        store.spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        inbox_dir,
    )
