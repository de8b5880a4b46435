"""Load a directory of delimited files into typed tables, tracking the status of every line."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from reelsift.operators.reports import union_tables
from reelsift.session import map_concurrently
from reelsift.sources.delimited import (
    FORMATS,
    LOADED,
    SKIPPED,
    LINE_STATUS_COLUMNS,
    FileFormat,
    get_quarantined_lines,
)
from reelsift.sources.store import Snapshot
from reelsift.sources.workspace import materialize


@dataclass(frozen=True)
class RawDataSource:
    """A `folder` with one file or subdirectory per dataset: `ratings`, `movies` and `users`.

    `parts` overrides a dataset's default location with a list of (relative path, layout) pairs.
    `refused` holds status records for any lines that were rejected before being written to a file.
    """

    folder: str
    formats: Sequence[FileFormat] = FORMATS
    refused: Sequence[DataFrame] = ()
    parts: Mapping[str, Sequence[tuple[str, str]]] = field(default_factory=dict)

    def load(self, snapshot: Snapshot) -> DataFrame:
        """Write one typed table per dataset and a `quarantine` table of invalid lines; return every line's status."""

        def read_part(
            file_format: FileFormat, relative_path: str, layout: str
        ) -> DataFrame:
            return replace(file_format, default_layout=layout).read_lines(
                snapshot.spark.read, f"{self.folder}/{relative_path}"
            )

        def load_dataset(file_format: FileFormat) -> DataFrame:
            parts = self.parts.get(
                file_format.dataset, [(file_format.dataset, file_format.default_layout)]
            )
            parsed_df = materialize(
                file_format.parse(
                    union_tables(read_part(file_format, *part) for part in parts)
                )
            )
            snapshot.write(file_format.dataset, file_format.typed_rows(parsed_df))
            return parsed_df.select(LINE_STATUS_COLUMNS)

        line_status_df = union_tables(
            [
                *map_concurrently(snapshot.spark, load_dataset, self.formats),
                *self.refused,
            ]
        )
        snapshot.write("quarantine", get_quarantined_lines(line_status_df))
        return line_status_df


def count_lines_by_status(line_status_df: DataFrame) -> DataFrame:
    """Count the total, skipped, quarantined and loaded lines of each dataset."""
    status = col("verdict")
    return line_status_df.groupBy("dataset").agg(
        count("*").alias("n_lines"),
        count_if(status == SKIPPED).alias("n_skipped"),
        count_if(~status.isin(SKIPPED, LOADED)).alias("n_quarantined"),
        count_if(status == LOADED).alias("n_loaded"),
    )
