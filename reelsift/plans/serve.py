"""Jobs that serve the requests in the `requests` table, deduplicating retries.

Jobs given a `model_dir` serve from the models published there by a training job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models.serving import (
    serve_requests,
    serve_recommend_requests,
    answer_similar_calls,
)
from reelsift.models.training import DEFAULT_TRAINING, TrainingSettings
from reelsift.operators.joins import lookup_join
from reelsift.plans.inputs import Inputs
from reelsift.plans.train import train_hybrid_model
from reelsift.sources.store import get_output_store
from reelsift.sources.workspace import make_unique_path, materialize


def serve_from_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Serve all recommend, predict, explain and similar requests from one saved model, and publish `answers`.

    If `model_dir` is set, only `requests` is read from `data_dir`, and a partially saved model is
    rejected. Otherwise, a model is first trained and saved to a new directory.
    """
    if model_dir is None:
        train_hybrid_model(
            spark,
            data_dir,
            model_dir := make_unique_path(spark, "hybrid-model"),
            settings,
        )
    inputs = Inputs(spark, data_dir, model_dir)
    responses = serve_requests(inputs.recommender(), inputs.table("requests"))
    return get_output_store(spark, output_dir, "answers").write("answers", responses)


def serve_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve each recommendation request using its `user_id`, `top_n` and `method_name`, and publish `answers`."""
    inputs = Inputs(spark, data_dir, model_dir)
    requests = materialize(
        inputs.requests("recommend", "user_id", "top_n", "method_name")
    )
    responses = serve_recommend_requests(
        inputs.recommender().narrowed_to(requests), requests
    )
    return get_output_store(spark, output_dir, "answers").write("answers", responses)


def serve_similar_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Serve each similar-movies request using its `movie_id` and `top_n`."""
    inputs = Inputs(spark, data_dir, model_dir)
    catalogue = (
        inputs.content_recommender().content.catalogue
        if model_dir
        else inputs.catalogue()
    )
    return answer_similar_calls(
        catalogue, materialize(inputs.requests("similar", "movie_id", "top_n"))
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the rating for each requested user-movie pair with the stored model, including cold-start IDs."""
    inputs = Inputs(spark, data_dir, model_dir)
    return inputs.stored_model().predict(
        inputs.requests("predict", *RATING_KEY_COLUMNS)
    )


def explain_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the matching genres, explanation text and predicted rating for each requested user-movie pair."""
    inputs = Inputs(spark, data_dir, model_dir)
    requests = inputs.requests("explain", *RATING_KEY_COLUMNS)
    explained = inputs.recommender(
        None if model_dir else inputs.ratings(of_users=requests)
    ).explain(requests)
    return explained.select(
        "request_id",
        "title",
        "matching_genres",
        "explanation",
        "predicted_rating",
        "error",
    )


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title for each request with a `movie_id`, with a status of "found", "untitled" or "unknown"."""
    inputs = Inputs(spark, data_dir)
    requests = (
        inputs.table("requests").select("request_id", "movie_id").dropna().distinct()
    )
    status = when(col("title").isNull(), "untitled").otherwise("found").alias("status")
    resolved = lookup_join(
        requests, inputs.table("movies").select("movie_id", "title", status), "movie_id"
    )
    return resolved.select("request_id", "movie_id", "title", "status").fillna(
        {"status": "unknown"}
    )
