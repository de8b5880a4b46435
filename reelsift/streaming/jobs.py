"""Streaming jobs over the tables in a data directory. Each resumes from its checkpoint given the same `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.models.recommender import Recommender
from reelsift.operators.sizing import task_count
from reelsift.plans.inputs import Inputs
from reelsift.sources.delimited import RATINGS_FORMAT
from reelsift.sources.store import Store, get_output_store
from reelsift.streaming import sinks
from reelsift.streaming.replay import replay_lines, replay_rows


def stream_clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a clean ratings table from incoming rating files and quarantine invalid lines."""
    lines_df = Inputs(spark, data_dir).table("rating_lines")
    store = get_output_store(spark, output_dir, "streamed-ratings")
    return sinks.CleanRatingsSink().catch_up(
        replay_lines(lines_df, RATINGS_FORMAT, store), store, task_count(lines_df)
    )


def stream_movie_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count and mean from a stream in which users may update their ratings."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "streamed-popularity")
    return _replay_to_sink(sinks.PopularitySink(), inputs.table("ratings"), store)


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain user genre profiles from a stream of ratings."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "streamed-profiles")
    return _replay_to_sink(
        sinks.ProfilesSink(inputs.catalogue()), inputs.table("ratings"), store
    )


def stream_prediction_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's daily RMSE and MAE on a stream of ratings."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "streamed-errors")
    return _replay_to_sink(
        sinks.DailyErrorsSink(inputs.stored_model()), inputs.table("ratings"), store
    )


def stream_recommendation_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve a stream of recommendation requests, each exactly once despite retries and restarts.

    The models are published to the store first, so every micro-batch uses the same ones, even after a restart.
    """
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "streamed-answers")
    if store.latest().number == 0:
        with store.publish() as snapshot:
            inputs.recommender().save(snapshot)
    return _replay_to_sink(
        sinks.ResponsesSink(Recommender.load(store.latest())),
        inputs.table("requests"),
        store,
    )


def _replay_to_sink(sink: sinks.Sink, df: DataFrame, store: Store) -> DataFrame:
    return sink.catch_up(replay_rows(df, store), store, task_count(df))
