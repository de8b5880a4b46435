"""Jobs that evaluate the stored factor model and the content model."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, floor, lit

from reelsift.defaults import LIKE_THRESHOLD, LIST_LENGTH, SPLIT_SEED, TEST_FRACTION
from reelsift.functions.ratings import is_liked
from reelsift.models.content import ContentModel
from reelsift.models.evaluation import lists_for_sample, metric_names, quality_by_method
from reelsift.models.recommender import Recommender
from reelsift.operators import metrics
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.profiles import fit_profiles_per_threshold
from reelsift.operators.reports import fill_missing_keys
from reelsift.operators.statistics import popularity
from reelsift.plans.inputs import Inputs

# A sample mean deviates by more than this many standard errors less than once in a million runs.
_STANDARD_ERRORS = 5


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and MAE on all clean ratings, none of which were in its training data."""
    inputs = Inputs(spark, data_dir)
    return metrics.compute_error_metrics(
        inputs.stored_model().predict(inputs.ratings())
    )


def errors_by_user_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's errors by gender, occupation and ten-year age bucket, to find underserved groups."""
    inputs = Inputs(spark, data_dir)
    attributes = {
        "gender": col("gender"),
        "occupation": col("occupation"),
        "age": floor(col("age") / 10) * 10,
    }
    predictions = inputs.stored_model().predict(inputs.ratings())
    return metrics.errors_by_attribute(predictions, inputs.table("users"), attributes)


def evaluate_sampled_users(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 100,
    k: int = LIST_LENGTH,
    method: str = "content",
    like_threshold: float = LIKE_THRESHOLD,
    relevance: float = LIKE_THRESHOLD,
    test_share: float = TEST_FRACTION,
    split_seed: int = SPLIT_SEED,
) -> DataFrame:
    """Evaluate one method's recommendations on held-out ratings for a deterministic sample of test users.

    `like_threshold` is the minimum rating for a movie to contribute to a profile, and `relevance` to count as a hit.
    """
    inputs = Inputs(spark, data_dir)
    train, test = inputs.split(test_share, split_seed)
    factor_model = None if method == "content" else inputs.stored_model()
    recommender = Recommender.of(
        train, inputs.catalogue(), factor_model, like_threshold=like_threshold
    )
    sample = lists_for_sample(recommender, test, method, sample_size, k, relevance)
    ranking_metrics = metrics.mean_precision_recall(sample.entries, sample.relevant, k)
    return ranking_metrics.select(
        lit(sample.users.count()).cast("bigint").alias("users_sampled"), "*"
    )


def approx_list_quality(
    spark: SparkSession, data_dir: str, error: float = 0.05, k: int = LIST_LENGTH
) -> DataFrame:
    """Estimate the content model's held-out precision and recall to within `error` standard deviations.

    The required sample size is independent of the number of users.
    """
    inputs = Inputs(spark, data_dir)
    train, test = inputs.split()
    liked = test.filter(is_liked())
    sample_size = math.ceil((_STANDARD_ERRORS / error) ** 2)
    sample = lists_for_sample(
        Recommender.of(train, inputs.catalogue()), liked, "content", sample_size, k
    )
    ranking_metrics = metrics.mean_precision_recall(
        sample.entries, sample.relevant, k
    ).withColumnsRenamed(metric_names(k))
    n_users = lit(liked.select("user_id").distinct().count()).cast("bigint")
    estimates = ranking_metrics.unpivot(
        [], list(metric_names(k).values()), "metric", "estimate"
    )
    return estimates.select("metric", n_users.alias("n_users"), "estimate")


def compare_methods(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    relevance: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compare the collaborative, content and hybrid methods by held-out precision, recall and coverage."""
    inputs = Inputs(spark, data_dir)
    train, test = inputs.split()
    return quality_by_method(
        Recommender.of(train, inputs.catalogue(), inputs.stored_model()),
        test,
        k,
        relevance,
    )


def like_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (3.0, 3.5, 4.0, 4.5),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Evaluate the content model on held-out ratings for each like threshold used to build the profiles."""
    inputs = Inputs(spark, data_dir)
    train, test = inputs.split()
    relevant = metrics.relevant_pairs(test)
    catalogue = inputs.catalogue()
    content_model = ContentModel(
        catalogue,
        fit_profiles_per_threshold(train, catalogue, thresholds),
        popularity(train),
    )
    users = metrics.count_relevant_per_user(relevant).withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    recommendations = Recommender(content_model, train).lists(users, ["content"], k)
    n_fallback = count_if(metrics.is_first_entry() & (col("source") == "popular"))
    entries = explode_with_rank(recommendations, "content", keep_empty=True)
    ranking_metrics = metrics.mean_precision_recall(
        entries, relevant, k, ["threshold"], n_fallback=n_fallback
    )
    output_cols = [
        "threshold",
        "users_evaluated",
        "n_fallback",
        "precision_at_k",
        "recall_at_k",
    ]
    return fill_missing_keys(ranking_metrics, "threshold", thresholds).select(
        output_cols
    )
