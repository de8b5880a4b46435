"""Jobs that compute descriptive statistics for the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelsift.functions.ratings import has_ids, is_valid
from reelsift.functions.scores import round_score
from reelsift.operators import statistics
from reelsift.operators.ordering import number_rows
from reelsift.plans.inputs import Inputs


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the clean ratings: counts, mean, standard deviation, sparsity and mean activity."""
    return statistics.describe_ratings(Inputs(spark, data_dir).ratings())


def approx_dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid raw ratings in a single scan, before deduplication, using approximate distinct counts."""
    return statistics.approx_describe_ratings(
        Inputs(spark, data_dir).table("ratings").filter(has_ids() & is_valid())
    )


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean ratings per user and per movie."""
    return statistics.count_activity(Inputs(spark, data_dir).ratings())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of rating counts per user and per movie, to show the long tail that means hide."""
    return statistics.activity_percentiles(Inputs(spark, data_dir).ratings())


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rating count, then by average rating."""
    inputs = Inputs(spark, data_dir)
    sort_keys = [
        desc("rating_count"),
        round_score(col("avg_rating")).desc(),
        "movie_id",
    ]
    ranked = number_rows(statistics.popularity(inputs.ratings()), sort_keys, "rank")
    with_titles = ranked.join(inputs.table("movies"), "movie_id", "left")
    return with_titles.select("movie_id", "title", "rating_count", "avg_rating", "rank")
