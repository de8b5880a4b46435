"""Publish a job's output tables atomically, so that a failure or rerun never exposes partial results.

A run writes each table to a new directory and then commits a small JSON manifest that lists the
directories. Readers use the latest manifest. Nothing is overwritten or deleted: the directories of an
interrupted run are simply never referenced. A store supports one writer at a time.

Upserts are merge-on-read: only the changed rows are written, under `<table>.changes`, and `Snapshot.read`
merges them with the base table. Reads therefore return the current rows, however the table was written.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType, StructType

from reelsift.operators.overlay import (
    REMOVED,
    STEP,
    get_latest_changes,
    apply_changes,
    filter_by_keys,
)
from reelsift.operators.sizing import estimate_size_bytes
from reelsift.session import map_concurrently
from reelsift.sources.files import SharedPath
from reelsift.sources.workspace import make_unique_path, create_temp_dir

logger = logging.getLogger(__name__)

MAX_CHANGE_FOLDERS = 16

# The metadata file in each table directory that records the number of bytes written there.
_SIZE_FILE = "_bytes"


@dataclass
class Snapshot:
    """A consistent set of tables, with JSON metadata such as model settings in `notes`."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders(self, name: str) -> list[str]:
        """Return a table's directories relative to the store root, or an empty list if the table does not exist."""
        return self.tables[name]["folders"] if name in self.tables else []

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by `keys_df`, a materialized or cached table of key columns."""
        if name not in self.tables:
            raise KeyError(f"no table {name!r} has been published in {self.root}")
        metadata = self.tables[name]
        dfs = [
            self._load(name, metadata["folders"]),
            *([self._changes(name)] if metadata.get("changes") else []),
        ]
        base_df, *change_dfs = dfs if keys_df is None else filter_by_keys(dfs, keys_df)
        return (
            apply_changes(base_df, *change_dfs, metadata["key"])
            if change_dfs
            else base_df
        )

    def is_intact(self, name: str) -> bool:
        """Check that a table exists and matches its recorded size, which detects an incomplete copy of a store."""

        def has_expected_size(folder: SharedPath) -> bool:
            size_file = folder / _SIZE_FILE
            return size_file.exists() and size_file.read_text() == str(
                folder.size() - size_file.size()
            )

        folders = [*self.folders(name), *self.tables.get(name, {}).get("changes", [])]
        return bool(folders) and all(
            has_expected_size(SharedPath(self.spark, f"{self.root}/{folder}"))
            for folder in folders
        )

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows, read back from storage."""
        return self._save(name, df, file_format, earlier=[])

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda table: self.write(*table), tables.items()
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the appended rows, read back from storage."""
        return self._save(name, df, "parquet", earlier=self.folders(name))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: Column | bool = False,
    ) -> None:
        """Upsert `df`, which must be unique on `key`, and delete the keys of rows where `removed` is true.

        The base table is rewritten only once its accumulated changes reach half its size, so the amortized
        cost is proportional to the upserted rows. Files are sorted by key to enable data skipping in `read`.
        """
        if name not in self.tables:
            self.write(name, df.filter(~lit(removed)).sortWithinPartitions(*key))
            return
        metadata = self.tables[name]
        metadata |= {"key": list(key), "steps": metadata.get("steps", 0) + 1}
        changes_df = df.withColumns(
            {REMOVED: lit(removed), STEP: lit(metadata["steps"]).cast("long")}
        )
        metadata["changes"] = [
            *metadata.get("changes", []),
            self._put(f"{name}.changes", changes_df.sortWithinPartitions(*key)),
        ]
        if len(metadata["changes"]) <= MAX_CHANGE_FOLDERS:
            return
        if 2 * estimate_size_bytes(self._changes(name)) >= estimate_size_bytes(
            self._load(name, metadata["folders"])
        ):
            self.write(name, self.read(name).orderBy(*key))
        else:
            metadata["changes"] = [
                self._put(
                    f"{name}.changes",
                    get_latest_changes(self._changes(name), key).orderBy(*key),
                )
            ]

    def _save(
        self, name: str, df: DataFrame, file_format: str, earlier: list[str]
    ) -> DataFrame:
        folder = self._put(name, df, file_format)
        self.tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [*earlier, folder],
        }
        return self._load(name, [folder])

    def _put(self, parent: str, df: DataFrame, file_format: str = "parquet") -> str:
        folder = f"{parent}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        path = SharedPath(self.spark, f"{self.root}/{folder}")
        df.write.format(file_format).options(
            **_get_write_options(df.schema, file_format)
        ).save(str(path))
        (path / _SIZE_FILE).write_text(str(path.size()))
        return folder

    def _changes(self, name: str) -> DataFrame:
        return self._load(
            name, self.tables[name]["changes"], (REMOVED, "boolean"), (STEP, "long")
        )

    def _load(
        self, name: str, folders: list[str], *extra_columns: tuple[str, str]
    ) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        for column in extra_columns:
            schema.add(*column)
        reader = self.spark.read.format(self.tables[name]["format"]).schema(schema)
        return reader.load([f"{self.root}/{folder}" for folder in folders])


@dataclass(frozen=True)
class Store:
    """A directory of published, versioned snapshots."""

    spark: SparkSession
    root: str

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one numbered 0 if nothing has been published."""
        manifest_dir = SharedPath(self.spark, f"{self.root}/_versions")
        latest_name = manifest_dir.last_name()
        manifest = (
            json.loads((manifest_dir / latest_name).read_text()) if latest_name else {}
        )
        return Snapshot(self.spark, self.root, **manifest)

    @contextmanager
    def publish(self) -> Iterator[Snapshot]:
        """Yield a new snapshot based on the latest one, and commit its changes atomically when the context exits."""
        snapshot = self.latest()
        snapshot.number += 1
        yield snapshot
        temp_manifest = SharedPath(self.spark, f"{self.root}/_draft-{uuid.uuid4().hex}")
        temp_manifest.write_text(
            json.dumps(
                {
                    "number": snapshot.number,
                    "tables": snapshot.tables,
                    "notes": snapshot.notes,
                }
            )
        )
        temp_manifest.rename(
            SharedPath(self.spark, f"{self.root}/_versions/{snapshot.number:010d}.json")
        )
        logger.info(
            "published version %d in %s: %s",
            snapshot.number,
            self.root,
            ", ".join(sorted(snapshot.tables)),
        )

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish a single table and return it, read back from storage."""
        with self.publish() as snapshot:
            return snapshot.write(name, df, file_format)


def create_temp_snapshot(spark: SparkSession) -> Snapshot:
    """Create a snapshot that is never published and is deleted when the application exits."""
    return Snapshot(spark, create_temp_dir(spark))


def get_output_store(spark: SparkSession, output_dir: str | None, label: str) -> Store:
    """Return the store in `output_dir` or, if none is given, a new store in the cluster's shared directory."""
    return Store(
        spark, str(output_dir) if output_dir else make_unique_path(spark, label)
    )


def _get_write_options(schema: StructType, file_format: str) -> dict[str, str]:
    """Use zstd for Parquet tables with float vectors, which Snappy cannot compress as it has no entropy coding."""
    has_vectors = any(
        isinstance(column.dataType, ArrayType)
        and column.dataType.elementType == FloatType()
        for column in schema
    )
    return {"compression": "zstd"} if has_vectors and file_format == "parquet" else {}
