"""Jobs that ingest delimited files into typed tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.genres import FLAG_COLUMNS, genre_names
from reelsift.operators.reports import fill_missing_keys
from reelsift.session import map_concurrently
from reelsift.sources.delimited import (
    FORMATS,
    MOVIES_FORMAT,
    RATINGS_FORMAT,
    USERS_FORMAT,
    FileFormat,
)
from reelsift.sources.files import SharedPath
from reelsift.sources.line_tables import get_unwritable_lines, write_line_files
from reelsift.sources.loading import RawDataSource, count_lines_by_status
from reelsift.sources.store import get_output_store
from reelsift.sources.tables import read_table, table_path
from reelsift.sources.workspace import create_temp_dir

LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "users": "user_lines",
}


def load_delivery(
    spark: SparkSession, data_dir: str, formats: Sequence[FileFormat] = FORMATS
) -> RawDataSource:
    """Return a source for the delimited files in `data_dir`, restoring them first if archived as line tables."""
    if not any(
        SharedPath(spark, table_path(data_dir, LINE_TABLES[form.dataset])).exists()
        for form in formats
    ):
        return RawDataSource(data_dir, formats)
    staging_dir = create_temp_dir(spark)

    def restore_files(form: FileFormat) -> DataFrame:
        lines = read_table(spark, data_dir, LINE_TABLES[form.dataset])
        write_line_files(lines, f"{staging_dir}/{form.dataset}")
        return get_unwritable_lines(lines, form)

    return RawDataSource(
        staging_dir, formats, refused=map_concurrently(spark, restore_files, formats)
    )


def load_full_delivery(
    spark: SparkSession,
    data_dir: str,
    files: Sequence[str] | None,
    user_layout: str | Sequence[str],
) -> RawDataSource:
    """Return a source for all three datasets in `data_dir`, using the default file names unless `files` is given.

    `files` lists the rating file, the movie file and then any user files. `user_layout` is one layout for all
    user files, or one per file.
    """
    layouts = [user_layout] if isinstance(user_layout, str) else list(user_layout)
    if files is None:
        (layout,) = layouts
        return load_delivery(
            spark,
            data_dir,
            (
                RATINGS_FORMAT,
                MOVIES_FORMAT,
                replace(USERS_FORMAT, default_layout=layout),
            ),
        )
    rating_file, movie_file, *user_files = files
    user_parts = list(
        zip(
            user_files,
            layouts * len(user_files) if len(layouts) == 1 else layouts,
            strict=True,
        )
    )
    return RawDataSource(
        data_dir,
        parts={
            "ratings": [(rating_file, "")],
            "movies": [(movie_file, "")],
            "users": user_parts,
        },
    )


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] | None = None,
    user_layout: str | Sequence[str] = "pipe",
) -> DataFrame:
    """Load the rating, movie and user files, and count the lines skipped, quarantined and loaded.

    Publishes `ratings`, `movies` and `users`, each with its file order in `position`, along with
    the `quarantine` table and the returned `line_counts`.
    """
    with get_output_store(spark, output_dir, "dataset").publish() as version:
        line_counts = count_lines_by_status(
            load_full_delivery(spark, data_dir, files, user_layout).load(version)
        )
        return version.write(
            "line_counts", fill_missing_keys(line_counts, "dataset", list(LINE_TABLES))
        )


def read_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the tab-separated rating files into typed rows numbered in file order; quarantine malformed lines."""
    return _ingest_dataset(spark, data_dir, output_dir, RATINGS_FORMAT)


def read_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the pipe-separated movie files, converting the 19 flags to genre names; quarantine malformed lines."""
    movies = _ingest_dataset(spark, data_dir, output_dir, MOVIES_FORMAT)
    return movies.withColumn("genres", genre_names()).drop(*FLAG_COLUMNS)


def read_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read pipe-separated and comma-separated user files into one typed table; quarantine malformed lines."""
    return _ingest_dataset(spark, data_dir, output_dir, USERS_FORMAT).drop("position")


def _ingest_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None, form: FileFormat
) -> DataFrame:
    with get_output_store(spark, output_dir, form.dataset).publish() as version:
        load_delivery(spark, data_dir, [form]).load(version)
    return version.read(form.dataset)
