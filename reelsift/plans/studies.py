"""Offline evaluation jobs that compare the recommendation methods across settings or on logged requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsift.defaults import LIKE_THRESHOLD
from reelsift.models.experiments import Experiment, compare_experiments
from reelsift.models.hindsight import quality_per_method, replay_requests
from reelsift.operators.cleaning import clean_ratings, build_catalogue_from_feed
from reelsift.plans.ingest import load_full_delivery
from reelsift.plans.inputs import Inputs
from reelsift.session import map_concurrently
from reelsift.sources.store import get_output_store
from reelsift.sources.workspace import materialize

_START_OF_2023 = 1_672_531_200

# The default settings, a content-weighted blend using recent high ratings, and a stricter evaluation on another split.
STANDARD_EXPERIMENTS = (
    Experiment(),
    Experiment(
        like_threshold=4.0, cf_weight=0.4, cb_weight=0.8, content_since=_START_OF_2023
    ),
    Experiment(split_seed=7, test_share=0.3, k=5, relevance=4.5),
)


def run_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiments: Sequence[Experiment] = STANDARD_EXPERIMENTS,
    files: Sequence[str] | None = None,
    user_layout: str | Sequence[str] = "pipe",
) -> DataFrame:
    """Ingest delimited files and return each method's precision, recall and coverage for each experiment.

    Publishes the ingested tables, `quarantine`, and `results`, which includes all settings of each run.
    """
    with get_output_store(spark, output_dir, "experiments").publish() as version:
        load_full_delivery(spark, data_dir, files, user_layout).load(version)
        cleaned = clean_ratings(
            version.read("ratings"), "position"
        ), build_catalogue_from_feed(version.read("movies"), "position")
        ratings, catalogue = map_concurrently(spark, materialize, cleaned)
        results = version.write(
            "results",
            compare_experiments(ratings, catalogue, version.read("users"), experiments),
        )
    metric_columns = [
        "n_test",
        "users_evaluated",
        "precision_at_k",
        "recall_at_k",
        "coverage",
    ]
    return results.select("run_no", "method_name", *metric_columns)


def replay_request_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relevance: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Backtest each recommendation request: serve it from earlier ratings and evaluate it against later ones.

    Publishes `replayed_calls`, which is also returned, and a `report` of mean precision and recall per method.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.requests(
        "recommend", "user_id", "top_n", "method_name", "requested_at"
    )
    ratings = inputs.stored_ratings()
    replayed = replay_requests(
        inputs.recommender(ratings),
        ratings,
        inputs.table("rating_updates"),
        requests,
        relevance,
    )
    with get_output_store(spark, output_dir, "replay").publish() as version:
        results = version.write("replayed_calls", replayed)
        version.write("report", quality_per_method(results))
    return results
