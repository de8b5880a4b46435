"""Train and evaluate every method under multiple configurations, reusing work shared between runs."""

import json
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reelsift.defaults import (
    COLLABORATIVE_WEIGHT,
    CONTENT_WEIGHT,
    LIKE_THRESHOLD,
    LIST_LENGTH,
    METHODS,
    SPLIT_SEED,
    TEST_FRACTION,
)
from reelsift.models.evaluation import quality_by_method
from reelsift.models.recommender import Recommender
from reelsift.models.training import BIASES_ONLY, TrainingSettings, fit_factors
from reelsift.operators.reports import create_local_table, union_tables
from reelsift.operators.splitting import split_train_test
from reelsift.session import Result, map_concurrently
from reelsift.sources.workspace import materialize

_SETTINGS_SCHEMA = """
    run_no bigint, split_seed bigint, test_share double, k bigint, like_threshold double, relevance double,
    cf_weight double, cb_weight double, content_since bigint,
    n_factors bigint, passes bigint, regularisation double, bias_damping double, training_seed bigint"""


@dataclass(frozen=True)
class Experiment:
    """Settings for one run: the train/test split, the models and the top-`k` evaluation.

    Ratings of at least `like_threshold` feed the profiles, and test ratings of at least `relevance` are relevant.
    If `content_since` (Unix seconds) is set, the content model uses only training rows from that time onwards.
    The blend weights need not sum to 1.
    """

    split_seed: int = SPLIT_SEED
    test_share: float = TEST_FRACTION
    k: int = LIST_LENGTH
    like_threshold: float = LIKE_THRESHOLD
    relevance: float = LIKE_THRESHOLD
    cf_weight: float = COLLABORATIVE_WEIGHT
    cb_weight: float = CONTENT_WEIGHT
    content_since: int | None = None
    training: TrainingSettings = BIASES_ONLY

    def __post_init__(self):
        if (
            not 0 <= self.test_share <= 1
            or self.k < 1
            or min(self.cf_weight, self.cb_weight) < 0
        ):
            raise ValueError(
                f"the share must lie from 0 to 1, k be positive and no weight negative: {self}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Experiment":
        """Parse JSON overrides of the default settings, such as `{"k": 5, "training": {"n_factors": 20}}`."""
        overrides = json.loads(text)
        return cls(
            **overrides
            | (
                {"training": TrainingSettings(**overrides["training"])}
                if "training" in overrides
                else {}
            )
        )


def compare_experiments(
    ratings: DataFrame,
    catalogue: DataFrame,
    users: DataFrame,
    experiments: Sequence[Experiment],
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Return one row per `run_no` (1-based) and `method_name`, with `n_test`, ranking metrics and all settings.

    `ratings` must be cleaned, materialised and include `ts`. Only `users` with a relevant test rating are
    evaluated. Runs with the same split reuse it, and also reuse the factor model if their training settings match.
    """
    if not experiments:
        raise ValueError("there is no experiment to run")
    spark = ratings.sparkSession

    def compute_once_per_key(
        key_fn: Callable[[Experiment], Hashable],
        compute_fn: Callable[[Experiment], Result],
    ) -> dict:
        runs_by_key = {key_fn(run): run for run in experiments}
        results_by_key = dict(
            zip(runs_by_key, map_concurrently(spark, compute_fn, runs_by_key.values()))
        )
        return {run: results_by_key[key_fn(run)] for run in experiments}

    def get_split_params(run: Experiment) -> tuple[float, int]:
        return run.test_share, run.split_seed

    splits = compute_once_per_key(
        get_split_params,
        lambda run: split_train_test(ratings, *get_split_params(run), carried=["ts"]),
    )
    models = compute_once_per_key(
        lambda run: (get_split_params(run), run.training),
        lambda run: fit_factors(splits[run].train, run.training),
    )

    def evaluate_run(run: Experiment) -> DataFrame:
        (train, test), weights = splits[run], (run.cf_weight, run.cb_weight)
        recent_train = (
            None
            if run.content_since is None
            else train.filter(col("ts") >= run.content_since)
        )
        recommender = Recommender.of(
            train, catalogue, models[run], weights, run.like_threshold, recent_train
        )
        metrics = quality_by_method(
            recommender, test, run.k, run.relevance, users, methods
        )
        n_test = lit(test.count()).cast("bigint").alias("n_test")
        return materialize(
            metrics.select("method_name", n_test, *metrics.drop("method_name").columns)
        )

    results = compute_once_per_key(lambda run: run, evaluate_run)
    numbered_runs = list(enumerate(experiments, start=1))
    all_metrics = union_tables(
        results[run].select(lit(run_no).cast("bigint").alias("run_no"), "*")
        for run_no, run in numbered_runs
    )
    settings = create_local_table(
        spark,
        [(run_no, *_flatten_settings(run)) for run_no, run in numbered_runs],
        _SETTINGS_SCHEMA,
    )
    return all_metrics.join(broadcast(settings), "run_no")


def _flatten_settings(run: Experiment) -> list:
    *top_level_values, training = asdict(run).values()
    return [*top_level_values, *training.values()]
