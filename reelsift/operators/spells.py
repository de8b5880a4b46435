"""Point-in-time lookup of each user's ratings, without joining every snapshot to every update.

A validity interval (`spell`) is a rating in effect from `since` (inclusive) to `until` (exclusive), in seconds.
A snapshot (`moment`) is a user at a point in time. A sweep line sorts snapshots and interval endpoints
together by user and time, and stays distributed even for heavily skewed users. A running count then
numbers the snapshots, so each interval covers a contiguous range of snapshot ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from reelsift.functions.ratings import RATING_KEY_COLUMNS, has_ids, is_valid
from reelsift.operators.joins import ROWS_PER_SALT, lookup_join
from reelsift.operators.ordering import latest_per_key, add_prefix_sums
from reelsift.operators.sizing import task_count
from reelsift.sources.workspace import materialize

_ALWAYS, _NEVER = -(2**63), 2**63 - 1

# Intervals covering more snapshots than this are split into chunks and repartitioned before being exploded.
MOMENTS_PER_PIECE = 1000


def current_rating_intervals(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the validity intervals of each user-movie pair's current rating, excluding invalid ratings.

    The current rating comes from the highest-`seq` update so far, falling back to `ratings`.
    """
    initial = ratings.select(
        *RATING_KEY_COLUMNS,
        lit(_ALWAYS).alias("ts"),
        lit(_ALWAYS).alias("seq"),
        "rating"
    )
    intervals = _running_latest_rows(
        _filter_timestamped_updates(feed).unionByName(initial), asc("ts"), _NEVER
    )
    return intervals.toDF(*RATING_KEY_COLUMNS, "rating", "since", "until")


def future_rating_intervals(feed: DataFrame) -> DataFrame:
    """Return the validity intervals of each user-movie pair's future rating, excluding invalid ratings.

    The future rating at a given time comes from the highest-`seq` update after that time.
    """
    return _running_latest_rows(
        _filter_timestamped_updates(feed), desc("ts"), _ALWAYS
    ).toDF(*RATING_KEY_COLUMNS, "rating", "until", "since")


def merge_equivalent_snapshots(snapshots: DataFrame, feed: DataFrame) -> DataFrame:
    """Replace each snapshot's `second` with that of the user's first snapshot since their last update.

    No ratings change between the two, so the same intervals cover both and only need to be expanded once.
    `snapshots` must be materialized.
    """
    updates = _filter_timestamped_updates(feed).selectExpr(
        "user_id", "ts AS second", "1 AS n_updates"
    )
    events = materialize(
        updates.union(snapshots.selectExpr("user_id", "second", "0")).distinct()
    )
    with_counts = add_prefix_sums(
        events,
        ["user_id", "second", desc("n_updates")],
        {"n_earlier": col("n_updates")},
    )
    snapshot_key = struct("user_id", "second").alias("when")
    version_key = struct("user_id", "n_earlier").alias("lull")
    versions = materialize(
        with_counts.filter("n_updates = 0").select(snapshot_key, version_key)
    )
    earliest = lookup_join(
        versions,
        versions.groupBy("lull").agg(F.min("when.second").alias("second")),
        "lull",
    ).drop("lull")
    return lookup_join(
        snapshots.select("*", snapshot_key).drop("second"),
        materialize(earliest),
        "when",
    ).drop("when")


@dataclass(frozen=True)
class Sweep:
    """The result of a sweep-line join between snapshots and validity intervals.

    `moments` holds the distinct snapshots, each with its id in `moment`. `spells` holds the intervals,
    each covering the snapshot ids from `first` to `last` inclusive.
    """

    moments: DataFrame
    spells: DataFrame

    @classmethod
    def of(cls, snapshots: DataFrame, intervals: DataFrame, counted: Column) -> "Sweep":
        """Match `snapshots` (`user_id`, `second`) to `intervals`, which must be distinct.

        A snapshot's `n_counted` is the number of intervals that cover it and satisfy `counted`.
        """
        weighted = intervals.select(
            "user_id", struct("*").alias("spell"), counted.cast("int").alias("weight")
        )
        endpoints = weighted.selectExpr(
            "*",
            "stack(2, spell.since, weight, spell.until, -weight) AS (second, change)",
        )
        snapshot_keys = snapshots.select("user_id", "second").distinct()
        events = materialize(
            endpoints.drop("weight").unionByName(
                snapshot_keys, allowMissingColumns=True
            )
        )

        # Every interval closes within its own user's events, so the prefix sums need no reset between users.
        is_snapshot = col("spell").isNull()
        increments = {
            "moment": is_snapshot.cast("int"),
            "n_counted": zeroifnull("change"),
        }
        with_sums = materialize(
            add_prefix_sums(
                events, ["user_id", "second", asc_nulls_last("spell")], increments
            )
        )
        range_aggs = F.min("moment").alias("first"), (F.max("moment") - 1).alias("last")
        interval_ranges = (
            with_sums.filter(~is_snapshot)
            .groupBy("spell")
            .agg(*range_aggs)
            .filter("first <= last")
        )
        numbered_snapshots = materialize(
            with_sums.filter(is_snapshot).select("user_id", "second", *increments)
        )
        return cls(
            numbered_snapshots,
            materialize(interval_ranges.select("spell.*", "first", "last")),
        )

    def throughout(self, ratings: DataFrame, most_per_user: int) -> DataFrame:
        """Convert static ratings to intervals covering all of their user's snapshots, without sorting them.

        `most_per_user` is an upper bound on the ratings per user. If it is high enough to allow a hot key,
        `ratings` is scanned a second time to detect skew.
        """
        user_ranges = self.moments.groupBy("user_id").agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        static_ratings = ratings.select(*RATING_KEY_COLUMNS, "rating")
        if most_per_user <= ROWS_PER_SALT:
            return static_ratings.join(user_ranges, "user_id")
        return lookup_join(static_ratings, materialize(user_ranges), "user_id", "inner")


def expand_intervals_to_snapshots(intervals: DataFrame) -> DataFrame:
    """Explode the intervals of a `Sweep` into one (`moment`, `movie_id`, `rating`) row per covered snapshot."""
    chunk_starts = explode(sequence("first", "last", lit(MOMENTS_PER_PIECE))).alias(
        "first"
    )
    chunks = intervals.select("movie_id", "rating", "last", chunk_starts).repartition(
        task_count(intervals), "first", "movie_id"
    )
    snapshot_ids = sequence(
        "first", least("last", col("first") + MOMENTS_PER_PIECE - 1)
    )
    return chunks.select(explode(snapshot_ids).alias("moment"), "movie_id", "rating")


def _filter_timestamped_updates(feed: DataFrame) -> DataFrame:
    return feed.filter(has_ids() & col("ts").isNotNull()).select(
        *RATING_KEY_COLUMNS, "ts", "seq", "rating"
    )


def _running_latest_rows(
    updates: DataFrame, time_order: Column, open_end_ts: int
) -> DataFrame:
    """Return the valid rows that set their pair's running maximum `seq` in `time_order`.

    `next_ts` is the `ts` of the next row to set it, valid or not, or `open_end_ts` if there is none.
    Each pair is deduplicated to one row per second before the window shuffles it to a single task.
    """
    window = Window.partitionBy(*RATING_KEY_COLUMNS).orderBy(time_order)
    return (
        latest_per_key(updates, [*RATING_KEY_COLUMNS, "ts"], "seq")
        .withColumn("highest", F.max("seq").over(window))
        .filter("seq = highest")
        .select(
            *RATING_KEY_COLUMNS,
            "rating",
            "ts",
            coalesce(lead("ts").over(window), lit(open_end_ts)).alias("next_ts")
        )
        .filter(is_valid())
    )
