"""End-to-end batch pipeline, from delimited files to published recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsift.defaults import (
    COLLABORATIVE_WEIGHT,
    CONTENT_WEIGHT,
    LIKE_THRESHOLD,
    LIST_LENGTH,
    SPLIT_SEED,
    TEST_FRACTION,
)
from reelsift.models.evaluation import write_report
from reelsift.models.recommender import Recommender, validate_list_arguments
from reelsift.models.similarity import find_all_similar_movies
from reelsift.models.training import DEFAULT_TRAINING, TrainingSettings
from reelsift.operators.cleaning import clean_ratings, build_catalogue_from_feed
from reelsift.operators.reports import create_local_table
from reelsift.operators.splitting import split_train_test
from reelsift.operators.statistics import describe_ratings
from reelsift.plans.ingest import load_full_delivery
from reelsift.sources.store import get_output_store
from reelsift.sources.workspace import materialize

_N_SIMILAR_MOVIES = 5


def train_evaluate_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: DataFrame | Sequence[int] | None = None,
    n: int = LIST_LENGTH,
    method: str = "hybrid",
    settings: TrainingSettings = DEFAULT_TRAINING,
    weights: Sequence[float] = (COLLABORATIVE_WEIGHT, CONTENT_WEIGHT),
    like_threshold: float = LIKE_THRESHOLD,
    relevance: float = LIKE_THRESHOLD,
    test_share: float = TEST_FRACTION,
    split_seed: int = SPLIT_SEED,
    files: Sequence[str] | None = None,
    user_layout: str | Sequence[str] = "pipe",
) -> DataFrame:
    """Load and clean the delimited files, fit both models, evaluate them and recommend `n` movies per user.

    `users` is a DataFrame with a `user_id` column or a short sequence of ids; it defaults to all loaded users.
    Neither model is trained on test rows. The loaded tables, `quarantine`, `statistics`, the models, the
    `report`, `similar_movies` and the returned `recommendations` are published atomically as one version,
    so an interrupted run leaves the outputs of the last successful run in place.
    """
    validate_list_arguments(n, [method])
    with get_output_store(spark, output_dir, "batch-run").publish() as version:
        load_full_delivery(spark, data_dir, files, user_layout).load(version)
        catalogue = materialize(
            build_catalogue_from_feed(version.read("movies"), "position")
        )
        train, test = split_train_test(
            clean_ratings(version.read("ratings"), "position"), test_share, split_seed
        )
        recommender = Recommender.train(
            train, catalogue, version, settings, weights, like_threshold
        )
        write_report(recommender, test, version, relevance=relevance)

        if users is None:
            users = version.read("users")
        elif not isinstance(users, DataFrame):
            users = create_local_table(
                spark, [[user_id] for user_id in users], "user_id bigint"
            )
        version.write_all(
            statistics=describe_ratings(train.unionByName(test)),
            similar_movies=find_all_similar_movies(catalogue, _N_SIMILAR_MOVIES),
            recommendations=recommender.recommend(
                users.select("user_id").dropna().distinct(), n, method
            ),
        )
    return version.read("recommendations")
