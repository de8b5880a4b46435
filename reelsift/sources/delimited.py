"""Read the delimited Latin-1 files of ratings, movies and users.

Files are read as text lines and parsed against a declared format. Spark's CSV reader is not used
because it silently drops blank lines and accepts numbers such as `+1` and `1e3`, and every line
must be accounted for. Whitespace is not trimmed, quotes are literal, and empty or missing fields are null.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from reelsift.functions.genres import FLAG_COLUMNS
from reelsift.operators.ordering import number_rows_across_runs

CHARSET = "ISO-8859-1"

LOADED, SKIPPED = "loaded", "skipped"
LINE_STATUS_COLUMNS = ["dataset", "file", "line", "verdict"]

# The regex that a non-empty field of each numeric type must match.
_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?",
}


@dataclass(frozen=True)
class FileFormat:
    """The schema (`fields`) and delimiter (`separator`) of a dataset's files.

    With `has_layouts`, files may be partitioned into `layout=<name>` directories. Files with the "comma"
    layout are comma-separated and contain header lines. Unpartitioned files use the `default_layout`.
    """

    dataset: str
    fields: Mapping[str, str]
    separator: str
    has_layouts: bool = False
    default_layout: str = "pipe"

    def read_lines(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        """Read every `line` under `path`, with its source `file` and the `offset` of its input split."""
        raw_df = reader.text(path)
        columns = {
            "file": col("_metadata.file_path"),
            "offset": col("_metadata.file_block_start"),
            "line": decode(col("value").cast("binary"), CHARSET),
        }
        if self.has_layouts:
            partition_layout = coalesce(col("layout").cast("string"), lit(""))
            columns["layout"] = (
                partition_layout
                if "layout" in raw_df.columns
                else lit(self.default_layout)
            )
        return raw_df.select(*(column.alias(name) for name, column in columns.items()))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line and record its status in `verdict`: "loaded", "skipped" or a rejection reason.

        Loaded lines get their typed fields and a `row_id` that increases within each split. All other
        lines keep their raw text instead.
        """
        is_loaded = col("verdict") == LOADED
        validated_df = lines_df.withColumn(
            "verdict", self._by_layout(self._verdict)
        ).select(
            lit(self.dataset).alias("dataset"),
            *lines_df.drop("line").columns,
            "verdict",
            when(~is_loaded, col("line")).alias("line"),
            # The counter increments only when its branch is evaluated, so loaded lines get consecutive ids.
            when(is_loaded, monotonically_increasing_id()).alias("row_id"),
            when(is_loaded, self._by_layout(_split_line)).alias("cells"),
        )
        cast_exprs = (
            f"{dtype}(nullif(get(cells, {i}), '')) AS {name}"
            for i, (name, dtype) in enumerate(self.fields.items())
        )
        return validated_df.selectExpr("* EXCEPT (cells)", *cast_exprs)

    def typed_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Return the loaded rows of the materialized `parsed_df`, with a 1-based `position` by file name and line."""
        numbered_df = number_rows_across_runs(
            parsed_df.filter(col("verdict") == LOADED), ["file", "offset"], "position"
        )
        return numbered_df.select(
            "position", *(["layout"] if self.has_layouts else []), *self.fields
        )

    def _by_layout(self, build_expr: Callable[[str], Column]) -> Column:
        if not self.has_layouts:
            return build_expr(self.separator)
        return when(col("layout") == "comma", build_expr(",")).otherwise(
            build_expr(self.separator)
        )

    def _verdict(self, separator: str) -> Column:
        line = col("line")
        headers = [",".join(self.fields)] if separator == "," else []
        field_patterns = (
            f"(?:{_NUMBER_PATTERNS.get(dtype, f'[^{separator}]++')})?"
            for dtype in self.fields.values()
        )
        line_pattern = r"\A" + rf"(?:[{separator}]|\z)".join(field_patterns) + r"\z"
        return (
            when(line.isin("", *headers), SKIPPED)
            .when(line.rlike(line_pattern), LOADED)
            .when(size(_split_line(separator)) > len(self.fields), "too_many_fields")
            .otherwise("malformed_number")
        )


RATINGS_FORMAT = FileFormat(
    "ratings",
    {"user_id": "bigint", "movie_id": "bigint", "rating": "double", "ts": "bigint"},
    "\t",
)
MOVIES_FORMAT = FileFormat(
    "movies",
    {"movie_id": "bigint"}
    | dict.fromkeys(
        ["title", "release_date", "video_release_date", "info_url"], "string"
    )
    | dict.fromkeys(FLAG_COLUMNS, "bigint"),
    "|",
)
USERS_FORMAT = FileFormat(
    "users",
    {
        "user_id": "bigint",
        "age": "int",
        "gender": "string",
        "occupation": "string",
        "zip_code": "string",
    },
    "|",
    has_layouts=True,
)
FORMATS = (RATINGS_FORMAT, MOVIES_FORMAT, USERS_FORMAT)


def get_quarantined_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines as quarantine records: `dataset`, `file`, `line` and `reason`."""
    invalid_df = lines_df.filter(~col("verdict").isin(LOADED, SKIPPED))
    return invalid_df.select(LINE_STATUS_COLUMNS).withColumnRenamed("verdict", "reason")


def _split_line(separator: str) -> Column:
    return split("line", re.escape(separator))
