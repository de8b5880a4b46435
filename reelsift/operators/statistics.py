"""Descriptive statistics for a ratings table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    try_divide,
    xxhash64,
)

from reelsift.functions.ratings import RATING_KEY_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
_SKETCH_BITS = 16
# Approximate percentiles have a relative rank error of at most 1/10,000.
_PERCENTILE_ACCURACY = 10_000


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Summarize cleaned ratings in one row: exact counts, mean, standard deviation, sparsity and mean activity."""
    totals = ratings.agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count("*").alias("n_ratings"),
        avg("rating").alias("avg_rating"),
        stddev_samp("rating").alias("rating_std"),
    )
    return totals.withColumns(
        {
            "sparsity": _sparsity("n_ratings"),
            "ratings_per_user": try_divide("n_ratings", "n_users"),
            "ratings_per_movie": try_divide("n_ratings", "n_movies"),
        }
    )


def approx_describe_ratings(ratings: DataFrame) -> DataFrame:
    """Summarize ratings in one row from a single scan, with approximate distinct counts.

    Each task shuffles three small HyperLogLog sketches instead of the ids.
    """

    def approx_distinct(column: str | Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    totals = ratings.agg(
        count("*").alias("n_rows"),
        avg("rating").alias("avg_rating"),
        approx_distinct("user_id").alias("n_users"),
        approx_distinct("movie_id").alias("n_movies"),
        approx_distinct(xxhash64(*RATING_KEY_COLUMNS)).alias("n_pairs"),
    )
    return totals.withColumn("sparsity", _sparsity("n_pairs"))


def count_activity(ratings: DataFrame) -> DataFrame:
    """Count the ratings per user and per movie in a single pass, returning `side`, `id` and `n_ratings`."""
    ids = ratings.select(col("user_id").alias("user"), col("movie_id").alias("movie"))
    return (
        ids.unpivot([], ["user", "movie"], "side", "id")
        .groupBy("side", "id")
        .agg(count("*").alias("n_ratings"))
    )


def activity_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the rating counts per user and per movie."""
    quantiles = [percentile / 100 for percentile in percentiles]
    per_side = (
        count_activity(ratings)
        .groupBy("side")
        .agg(
            count("*").alias("n_ids"),
            percentile_approx("n_ratings", quantiles, _PERCENTILE_ACCURACY).alias(
                "counts"
            ),
        )
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "counts"
    )
    exploded = per_side.select(
        "side", "n_ids", explode(by_percentile).alias("percentile", "n_ratings")
    )
    return exploded.select("side", "percentile", "n_ids", "n_ratings")


def popularity(ratings: DataFrame) -> DataFrame:
    """Compute `rating_count` and `avg_rating` for every rated movie."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("rating_count"), avg("rating").alias("avg_rating")
    )


def _sparsity(count_col: str) -> Column:
    return 1 - try_divide(count_col, col("n_users").cast("double") * col("n_movies"))
