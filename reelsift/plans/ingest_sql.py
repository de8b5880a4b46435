"""DuckDB reference queries for the `ingest` jobs."""

from reelsift.plans.inputs_sql import GENRE_NAMES_EXPR
from reelsift.sources.delimited import (
    MOVIES_FORMAT,
    RATINGS_FORMAT,
    USERS_FORMAT,
    FileFormat,
)

_NUMBER_PATTERNS = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,18}(\.\d+)?",
}


def _parse_lines_cte(
    file_format: FileFormat, table: str, separator: str, is_header: str = "false"
) -> str:
    """Build two CTEs: `<table>_judged` with each line's status in `verdict`, and `<table>_typed` with the valid lines parsed."""
    fields = list(enumerate(file_format.fields.items(), start=1))
    is_malformed = " OR ".join(
        f"NOT regexp_full_match(coalesce(cells[{i}], ''), '({_NUMBER_PATTERNS[data_type]})?')"
        for i, (_, data_type) in fields
        if data_type in _NUMBER_PATTERNS
    )
    cast_exprs = ", ".join(
        f"try_cast(nullif(cells[{i}], '') AS {data_type}) AS {name}"
        for i, (name, data_type) in fields
    )
    return rf"""
    {table}_judged AS (
        SELECT *, string_split(line, {separator}) AS cells,
               CASE WHEN line = '' OR {is_header} THEN 'skipped'
                    WHEN regexp_matches(line, '[\n\r]|[^\x00-\xFF]')
                         OR len(cells) > {len(fields)} OR {is_malformed} THEN 'bad'
                    ELSE 'loaded' END AS verdict
        FROM {table}),
    {table}_typed AS (
        SELECT *, row_number() OVER (ORDER BY line_no) AS position, {cast_exprs}
        FROM {table}_judged WHERE verdict = 'loaded')"""


PARSED_RATINGS_CTE = _parse_lines_cte(RATINGS_FORMAT, "rating_lines", "chr(9)")
PARSED_MOVIES_CTE = _parse_lines_cte(MOVIES_FORMAT, "movie_lines", "'|'")
PARSED_USERS_CTE = _parse_lines_cte(
    USERS_FORMAT,
    "user_lines",
    "if(layout = 'comma', ',', '|')",
    "(layout = 'comma' AND line = 'user_id,age,gender,occupation,zip_code')",
)

TYPED_RATINGS = f"WITH {PARSED_RATINGS_CTE} SELECT position, user_id, movie_id, rating, ts FROM rating_lines_typed"

TYPED_MOVIES = f"""
    WITH {PARSED_MOVIES_CTE}
    SELECT position, movie_id, title, release_date, video_release_date, info_url, {GENRE_NAMES_EXPR} AS genres
    FROM movie_lines_typed"""

TYPED_USERS = f"WITH {PARSED_USERS_CTE} SELECT layout, user_id, age, gender, occupation, zip_code FROM user_lines_typed"

_LINE_COUNT_EXPRS = """count(*) AS n_lines, count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'bad') AS n_quarantined, count(*) FILTER (verdict = 'loaded') AS n_loaded"""

LINE_COUNTS = f"""
    WITH {PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE}, {PARSED_USERS_CTE}
    SELECT 'ratings' AS dataset, {_LINE_COUNT_EXPRS} FROM rating_lines_judged
    UNION ALL SELECT 'movies', {_LINE_COUNT_EXPRS} FROM movie_lines_judged
    UNION ALL SELECT 'users', {_LINE_COUNT_EXPRS} FROM user_lines_judged"""
