"""Deduplicate, truncate, normalize and blend scored candidates from external recommenders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, struct, when

from reelsift.defaults import (
    LIST_LENGTH,
    MAX_CANDIDATE_POOL_SIZE,
    CANDIDATE_POOL_FACTOR,
)
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.functions.scores import round_score
from reelsift.kernels.scores import min_max_scale
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import (
    number_within_groups,
    rank_in_group,
    top_per_group,
)
from reelsift.operators.sizing import fits_broadcast

LIST_KEY = ["model_name", "user_id"]


def candidate_lists(scores: DataFrame) -> DataFrame:
    """Deduplicate the movies in each list, keeping the highest finite score."""
    finite_scores = scores.filter(F.abs("score") < float("inf"))
    return finite_scores.groupBy(*LIST_KEY, "movie_id").agg(
        F.max("score").alias("score")
    )


def top_entries(candidates: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top `n` entries of each list, with their `rank`."""
    return top_per_group(candidates, LIST_KEY, _ranking_order(), n)


def top_entries_with_titles(
    candidates: DataFrame, catalogue: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` entries with their titles. Movies not in the catalogue are dropped, not backfilled."""
    with_titles = lookup_join(
        top_entries(candidates, n),
        catalogue.select("movie_id", "title"),
        "movie_id",
        "inner",
    )
    return with_titles.select(
        *LIST_KEY,
        rank_in_group(LIST_KEY, _ranking_order()).alias("rank"),
        "movie_id",
        "title",
        "score"
    )


def filter_unrated_entries(
    candidates: DataFrame, catalogue: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Drop movies that are not in the catalogue or that the user has rated, and rank all remaining entries."""
    movie_ids = catalogue.select("movie_id")
    unrated = lookup_join(candidates, movie_ids, "movie_id", "left_semi").join(
        ratings, RATING_KEY_COLUMNS, "left_anti"
    )
    # A list is now no longer than the catalogue, so a small catalogue lets one task rank a whole list.
    if fits_broadcast(movie_ids):
        ranked = unrated.withColumn("rank", rank_in_group(LIST_KEY, _ranking_order()))
    else:
        ranked = number_within_groups(unrated, LIST_KEY, _ranking_order())
    return ranked.select(*LIST_KEY, "rank", "movie_id", "score")


def normalize_scores(candidates: DataFrame) -> DataFrame:
    """Add `score_norm`, min-max scaled to [0, 1] per list. Only a list's min and max are gathered in one task."""
    keyed = candidates.withColumn("list", struct(*LIST_KEY))
    score_bounds = keyed.groupBy("list").agg(
        F.min("score").alias("lowest"), F.max("score").alias("highest")
    )
    score_norm = min_max_scale(col("score"), col("lowest"), col("highest"))
    return lookup_join(keyed, score_bounds, "list").select(
        *candidates.columns, score_norm.alias("score_norm")
    )


def build_candidate_pools(
    candidates: DataFrame, model_names: Sequence[str], n: int = LIST_LENGTH
) -> DataFrame:
    """Return one row per user, with a column per model holding its candidate pool for a blend of `n` movies."""
    entry = struct("movie_id", "score")
    pool_cols = (
        collect_list(when(col("model_name") == model, entry)).alias(model)
        for model in model_names
    )
    return _pool_entries(candidates, model_names, n).groupBy("user_id").agg(*pool_cols)


def blend_lists(
    candidates: DataFrame, weights: Mapping[str, float], n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `n` movies by the weighted sum of their normalized scores in the models' pools.

    The result has a column for each model in `weights`, with 0 for a movie outside its pool, then `score` and `rank`.
    """
    # Pool size is bounded, so one shuffle by user covers the normalization, aggregation and ranking.
    entries = _pool_entries(candidates, list(weights), n).repartition("user_id")
    window = Window.partitionBy(*LIST_KEY)
    normalized = entries.withColumn(
        "norm",
        min_max_scale(
            col("score"), F.min("score").over(window), F.max("score").over(window)
        ),
    )
    norm_by_model = {
        model: when(col("model_name") == model, col("norm")).otherwise(0.0)
        for model in weights
    }
    pivoted = normalized.groupBy(*RATING_KEY_COLUMNS).agg(
        *(F.max(norm).alias(model) for model, norm in norm_by_model.items())
    )
    score = round_score(sum(weight * col(model) for model, weight in weights.items()))
    return top_per_group(
        pivoted.withColumn("score", score), ["user_id"], _ranking_order(), n
    )


def _pool_entries(
    candidates: DataFrame, model_names: Sequence[str], n: int
) -> DataFrame:
    return top_entries(
        candidates.filter(col("model_name").isin(*model_names)),
        min(CANDIDATE_POOL_FACTOR * n, MAX_CANDIDATE_POOL_SIZE),
    )


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("movie_id")]
