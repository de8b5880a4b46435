"""Input tables, each a Parquet file or directory that is read with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.genres import FLAG_COLUMNS

_RATING_SCHEMA = "seq bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
_GENRE_FLAG_FIELDS = ", ".join(f"{flag} int" for flag in FLAG_COLUMNS)
_MOVIE_SCHEMA = f"movie_id bigint, title string, release_date string, video_release_date string, info_url string, {_GENRE_FLAG_FIELDS}"
_REQUEST_PARAM_FIELDS = "user_id bigint, movie_id bigint, top_n int, method_name string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "rating_updates": f"{_RATING_SCHEMA}, batch_no int",
    "movies": _MOVIE_SCHEMA,
    "movie_updates": f"seq bigint, {_MOVIE_SCHEMA}",
    "users": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "requests": f"request_id bigint, kind string, {_REQUEST_PARAM_FIELDS}, requested_at timestamp",
    "user_factors": "user_id bigint, bias double, factors array<float>",
    "movie_factors": "movie_id bigint, bias double, factors array<float>",
    "candidate_scores": "user_id bigint, model_name string, movie_id bigint, score double",
    "rating_lines": "line_no bigint, line string",
    "movie_lines": "line_no bigint, line string",
    "user_lines": "line_no bigint, layout string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, inferring its schema from the files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
