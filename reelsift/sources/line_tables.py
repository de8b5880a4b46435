"""Restore delimited files that were archived as a table of `line_no` and `line`."""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, encode, lit

from reelsift.operators.sizing import task_count
from reelsift.sources.delimited import CHARSET, FileFormat

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches line order.
_MAX_FILES = 99_999


def write_line_files(lines_df: DataFrame, output_dir: str, min_files: int = 1) -> None:
    """Write the lines unchanged to Latin-1 files whose names sort in `line_no` order.

    The output is partitioned by `layout` if the table has that column.
    """
    partition_cols = ["layout"] if "layout" in lines_df.columns else []
    n_files = min(max(task_count(lines_df), min_files), _MAX_FILES)
    partitioned_df = lines_df.filter(~_is_unwritable()).repartitionByRange(
        n_files, "line_no"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, "line_no")
    # The text writer copies string bytes verbatim, so this cast preserves the Latin-1 encoding.
    encoded_df = sorted_df.select(
        *partition_cols, encode("line", CHARSET).cast("string")
    )
    encoded_df.write.partitionBy(*partition_cols).text(output_dir)


def get_unwritable_lines(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return status records for the lines that `write_line_files` omits because they cannot be written as Latin-1 lines."""
    return lines_df.filter(_is_unwritable()).select(
        lit(file_format.dataset).alias("dataset"),
        lit(None).cast("string").alias("file"),
        "line",
        lit("not_a_latin_1_line").alias("verdict"),
    )


def _is_unwritable() -> Column:
    """Match lines with a line break, a non-Latin-1 character or a leading BOM (stripped from a file's first line on read)."""
    return col("line").rlike(r"[\n\r[^\x00-\xFF]]") | col("line").startswith(
        BOM_UTF8.decode(CHARSET)
    )
