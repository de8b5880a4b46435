"""Batch serving of requests with per-row arguments. An invalid request never causes another to fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from reelsift.defaults import LIST_LENGTH, METHODS
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models.content import MOVIE_NOT_FOUND
from reelsift.models.recommender import Recommender, plain_list
from reelsift.models.similarity import find_similar_movies
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.reports import union_tables
from reelsift.session import map_concurrently
from reelsift.sources.workspace import materialize

STATUS_OK = "ok"

_QUERY_KEY = ["user_id", "method_name", "top_n"]

# Response columns and their default SQL expressions, used when a handler omits them or returns null.
_RESPONSE_DEFAULTS = {
    "status": f"'{STATUS_OK}'",
    "movie_ids": "CAST(array() AS array<bigint>)",
    "titles": "CAST(array() AS array<string>)",
    "scores": "CAST(array() AS array<double>)",
    "predicted_rating": "double(NULL)",
    "title": "string(NULL)",
    "matching_genres": "string(NULL)",
    "explanation": "string(NULL)",
}


def serve_requests(recommender: Recommender, requests: DataFrame) -> DataFrame:
    """Return one response per distinct request of a supported `kind`, with a `status` of "ok" or an error.

    "recommend" and "similar" populate `movie_ids`, `titles` and `scores`, which are otherwise empty.
    "predict" populates `predicted_rating`; "explain" also populates `title`, `matching_genres` and `explanation`.
    """
    handlers = {
        "recommend": _handle_recommend,
        "similar": _handle_similar,
        "predict": _predict,
        "explain": _handle_explain,
    }
    supported = requests.filter(col("kind").isin(*handlers)).select(
        "request_id", "kind", "movie_id", *_QUERY_KEY
    )
    deduplicated = materialize(supported.distinct())
    requests_by_kind = {
        kind: deduplicated.filter(col("kind") == kind) for kind in handlers
    }

    def dispatch(kind: str) -> DataFrame:
        responses = handlers[kind](
            recommender.narrowed_to(requests_by_kind[kind]), requests_by_kind[kind]
        )
        response_columns = {
            name: (
                coalesce(name, expr(default))
                if name in responses.columns
                else expr(default)
            )
            for name, default in _RESPONSE_DEFAULTS.items()
        }
        return responses.withColumns(response_columns).select(
            "request_id", lit(kind).alias("kind"), *response_columns
        )

    return union_tables(map_concurrently(requests.sparkSession, dispatch, handlers))


def serve_recommend_requests(
    recommender: Recommender, requests: DataFrame
) -> DataFrame:
    """Return the ranked movies for each row of `requests`, whose rows must be distinct.

    An invalid request yields a single row with rank 0 and an error status.
    """
    validated = validate_recommend_requests(requests.select("request_id", *_QUERY_KEY))
    errors = validated.filter(col("status") != STATUS_OK).select(
        "request_id", lit(0).alias("rank"), "status"
    )
    responses = attach_recommendations(
        recommender, validated.filter(col("status") == STATUS_OK)
    ).drop(*_QUERY_KEY)
    entries = recommender.with_catalogue(
        explode_with_rank(responses, "answer"), "title"
    )
    columns = ["request_id", "rank", "status", "movie_id", "title", "score"]
    return entries.select(columns).unionByName(errors, allowMissingColumns=True)


def answer_similar_calls(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the most similar movies for each row of `requests`, whose rows must be distinct.

    A request with an unknown movie or a `top_n` below 1 yields no rows.
    """
    valid_requests = (
        requests.select("request_id", "movie_id", "top_n")
        .fillna({"top_n": LIST_LENGTH})
        .filter(col("top_n") >= 1)
    )
    return find_similar_movies(
        valid_requests, catalogue, col("top_n"), _max_top_n(valid_requests)
    ).drop("movie_id", "top_n")


def validate_recommend_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default `top_n` and method, and add a `status` of "ok" or the first validation error."""
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(~col("method_name").isin(*METHODS), "bad_method")
        .when(col("top_n") < 1, "bad_top_n")
        .otherwise(STATUS_OK)
    )
    return requests.fillna({"top_n": LIST_LENGTH, "method_name": "hybrid"}).withColumn(
        "status", status
    )


def attach_recommendations(
    recommender: Recommender, valid_requests: DataFrame
) -> DataFrame:
    """Add an `answer` column, an array of `(movie_id, score)`, to `valid_requests`.

    Requests are deduplicated by query key before ranking, so a user's repeated queries are computed only once.
    """
    lengths = {
        method: when(col("method_name") == method, col("top_n")).otherwise(0)
        for method in METHODS
    }
    lists = recommender.lists_by_row(
        valid_requests.select(_QUERY_KEY).distinct(),
        lengths,
        _max_top_n(valid_requests),
    )
    query_key = struct(*_QUERY_KEY).alias("question")
    results = lists.select(query_key, concat(*map(plain_list, METHODS)).alias("answer"))
    return lookup_join(valid_requests.select("*", query_key), results, "question").drop(
        "question"
    )


def _handle_recommend(recommender: Recommender, calls: DataFrame) -> DataFrame:
    entries = serve_recommend_requests(recommender, calls).filter(col("rank") > 0)
    return _attach_result_arrays(
        validate_recommend_requests(calls), entries, "movie_id", "title", "score"
    )


def _handle_similar(recommender: Recommender, calls: DataFrame) -> DataFrame:
    catalogue = recommender.content.catalogue
    status = when(col("genre_set").isNull(), MOVIE_NOT_FOUND).when(
        col("top_n") < 1, "bad_top_n"
    )
    validated = lookup_join(
        calls, catalogue.select("movie_id", "genre_set"), "movie_id"
    ).withColumn("status", status)
    return _attach_result_arrays(
        validated,
        answer_similar_calls(catalogue, calls),
        "other_id",
        "other_title",
        "similarity_score",
    )


def _predict(recommender: Recommender, calls: DataFrame) -> DataFrame:
    return recommender.factors.predict(calls.select("request_id", *RATING_KEY_COLUMNS))


def _handle_explain(recommender: Recommender, calls: DataFrame) -> DataFrame:
    return recommender.explain(
        calls.select("request_id", *RATING_KEY_COLUMNS)
    ).withColumnRenamed("error", "status")


def _attach_result_arrays(
    validated: DataFrame, entries: DataFrame, *fields: str
) -> DataFrame:
    """Return each request's status with its id, title and score `fields` collected into three arrays ordered by rank."""
    lists = entries.groupBy("request_id").agg(
        sort_array(collect_list(struct("rank", *fields))).alias("list")
    )
    array_columns = (
        col("list")[field].alias(name)
        for field, name in zip(fields, ("movie_ids", "titles", "scores"))
    )
    return validated.join(lists, "request_id", "left").select(
        "request_id", "status", *array_columns
    )


def _max_top_n(calls: DataFrame) -> int:
    return calls.agg(F.max("top_n")).first()[0] or 1
