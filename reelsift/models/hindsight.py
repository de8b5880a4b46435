"""Backtest a request log: compare point-in-time recommendations with what each user liked afterwards.

Each user snapshot (`moment`) is treated as a separate user, with the ratings valid at that time and the
real user's factors. This lets the standard recommender serve all snapshots in one pass.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelsift.defaults import LIKE_THRESHOLD, METHODS
from reelsift.functions.ratings import RATING_KEY_COLUMNS, is_liked
from reelsift.models.recommender import Recommender
from reelsift.models.serving import (
    STATUS_OK,
    validate_recommend_requests,
    attach_recommendations,
)
from reelsift.operators.joins import lookup_join, prefilter, split_by_keys
from reelsift.operators.profiles import fit_profiles
from reelsift.operators.reports import fill_missing_keys
from reelsift.operators.spells import (
    Sweep,
    expand_intervals_to_snapshots,
    future_rating_intervals,
    merge_equivalent_snapshots,
    current_rating_intervals,
)
from reelsift.sources.workspace import materialize

# The last whole second that begins strictly before a request.
_SECOND_BEFORE = "unix_seconds(requested_at - INTERVAL 1 MICROSECOND)"


def replay_requests(
    recommender: Recommender,
    ratings: DataFrame,
    change_feed: DataFrame,
    requests: DataFrame,
    relevance: float = LIKE_THRESHOLD,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Replay the distinct `requests` and return each valid one with its `movie_ids`, `n_relevant` and `n_hits`.

    Profiles and exclusions use the cleaned `ratings` after applying the `change_feed` updates with `ts`
    before `requested_at`. Factors and popularity come unchanged from `recommender`. A movie is relevant
    if, among the user's remaining updates to it, the one with the highest `seq` is rated at least `relevance`.
    """
    valid_requests = validate_recommend_requests(requests).filter(
        col("status") == STATUS_OK
    )
    timed_requests = materialize(
        valid_requests.withColumn("second", expr(_SECOND_BEFORE))
    )
    # Five steps read the updates, so materialise them, prefiltered to users with a request.
    change_feed = materialize(
        prefilter(
            change_feed.select(*RATING_KEY_COLUMNS, "ts", "seq", "rating"),
            timed_requests.select("user_id"),
        )
    )
    timed_requests = materialize(
        merge_equivalent_snapshots(timed_requests, change_feed)
    )
    updated_keys = change_feed.select(
        *(col(key).try_cast(ratings.schema[key].dataType) for key in RATING_KEY_COLUMNS)
    )
    changed_ratings, unchanged_ratings = (
        prefilter(df, timed_requests.select("user_id"))
        for df in split_by_keys(ratings, updated_keys)
    )
    current_intervals = current_rating_intervals(
        changed_ratings, change_feed
    ).withColumn("is_coming", lit(False))
    future_intervals = (
        future_rating_intervals(change_feed)
        .filter(is_liked(threshold=relevance))
        .withColumn("is_coming", lit(True))
    )
    sweep = Sweep.of(
        timed_requests,
        current_intervals.unionByName(future_intervals),
        counted=col("is_coming"),
    )

    # Only catalogue movies affect or appear in recommendations, so the catalogue size bounds the rows per snapshot.
    catalogue_ids = recommender.content.catalogue.select("movie_id")
    unchanged_ratings, intervals = (
        lookup_join(df, catalogue_ids, "movie_id", "left_semi")
        for df in (unchanged_ratings, sweep.spells)
    )
    unchanged_intervals = sweep.throughout(
        unchanged_ratings, most_per_user=catalogue_ids.count()
    ).withColumn("is_coming", lit(False))
    catalogue_intervals = materialize(
        intervals.select(unchanged_intervals.columns)
        .union(unchanged_intervals)
        .drop("user_id")
    )
    history = expand_intervals_to_snapshots(
        catalogue_intervals.filter("NOT is_coming")
    ).withColumnRenamed("moment", "user_id")
    future_likes = expand_intervals_to_snapshots(
        catalogue_intervals.filter("is_coming")
    ).groupBy(col("moment").alias("user_id"))
    relevant_movies = materialize(
        future_likes.agg(collect_list("movie_id").alias("relevant"))
    )

    snapshot_key = struct("user_id", "second").alias("when")
    joined = lookup_join(
        timed_requests.select("*", snapshot_key),
        sweep.moments.select(snapshot_key, "moment", "n_counted"),
        "when",
    )
    snapshot_requests = joined.selectExpr(
        "request_id",
        "moment AS user_id",
        "method_name",
        "top_n",
        "n_counted AS n_relevant",
    )
    responses = attach_recommendations(
        _point_in_time_recommender(recommender, sweep.moments, history, like_threshold),
        materialize(snapshot_requests),
    )
    return lookup_join(materialize(responses), relevant_movies, "user_id").select(
        "request_id",
        "method_name",
        col("top_n").cast("bigint"),
        col("answer.movie_id").alias("movie_ids"),
        "n_relevant",
        zeroifnull(array_size(array_intersect("answer.movie_id", "relevant")))
        .cast("bigint")
        .alias("n_hits"),
    )


def quality_per_method(replayed: DataFrame) -> DataFrame:
    """Return each method's `n_calls`, and mean `precision` and `recall` over the `n_judged` requests with a relevant movie."""
    has_relevant = col("n_relevant") > 0
    metrics = replayed.groupBy("method_name").agg(
        count("*").alias("n_calls"),
        count_if(has_relevant).alias("n_judged"),
        avg(when(has_relevant, col("n_hits") / col("top_n"))).alias("precision"),
        avg(try_divide("n_hits", "n_relevant")).alias("recall"),
    )
    return fill_missing_keys(
        metrics, "method_name", METHODS, zeros=["n_calls", "n_judged"]
    )


def _point_in_time_recommender(
    recommender: Recommender, snapshots: DataFrame, history: DataFrame, threshold: float
) -> Recommender:
    """Build a recommender that treats each of the `snapshots` as a separate user."""
    snapshot_factors = lookup_join(
        snapshots, recommender.factors.users, "user_id", "inner"
    )
    factors = replace(
        recommender.factors,
        users=snapshot_factors.selectExpr("moment AS user_id", "bias", "factors"),
    )
    content = replace(
        recommender.content,
        profiles=fit_profiles(history, recommender.content.catalogue, threshold),
    )
    return replace(
        recommender,
        content=content,
        rated=history.select(RATING_KEY_COLUMNS),
        factors=factors,
        content_rated=None,
    )
