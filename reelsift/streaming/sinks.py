"""Streaming sinks that define how to apply each micro-batch and read the stored result.

Each batch writes only its own changes. None of these sinks drops late data, and their results
do not depend on micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, struct
from pyspark.sql.streaming import StreamingQuery

from reelsift.functions.ratings import RATING_KEY_COLUMNS, has_ids, is_valid
from reelsift.models.factors import FactorModel
from reelsift.models.recommender import Recommender
from reelsift.models.serving import serve_recommend_requests
from reelsift.operators import metrics, updates
from reelsift.operators.cleaning import deduplicate_pairs
from reelsift.operators.profiles import profiles_to_preferences
from reelsift.sources.delimited import RATINGS_FORMAT, get_quarantined_lines
from reelsift.sources.store import Store, Snapshot
from reelsift.sources.workspace import cached
from reelsift.streaming.changes import build_rating_changelog
from reelsift.streaming.runner import start_stream

# The last second of 2099. Later timestamps are treated as corrupt.
_MAX_TS = 4_102_444_799
_SECONDS_PER_DAY = 86_400

# `build_rating_changelog` sorts on a single numeric key, so Spark would use radix sort, which needs more memory per row.
_LOW_MEMORY_SORT_SETTINGS = {"spark.sql.sort.enableRadixSort": "false"}


class Sink(ABC):
    """Base class for sinks that incrementally update a stored result. Each sink needs its own store."""

    tuning: ClassVar[Mapping[str, str]] = {}

    def start(
        self,
        stream: DataFrame,
        store: Store,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. `trigger_interval` is a duration such as "1 minute"."""
        return start_stream(
            self.prepare(stream),
            store,
            self.apply,
            trigger_interval,
            partitions,
            self.tuning,
        )

    def catch_up(
        self, stream: DataFrame, store: Store, partitions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the stored result."""
        self.start(stream, store, partitions=partitions).awaitTermination()
        if "batch_id" not in store.latest().notes:
            # No data has arrived yet, so apply an empty batch to create the tables.
            with store.publish() as snapshot:
                self.apply(
                    store.spark.createDataFrame([], self.prepare(stream).schema),
                    snapshot,
                )
        return self.result(store.latest())

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query and use Spark's state store."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        """Merge a micro-batch into the snapshot being published."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Read the stored result from the given snapshot."""


class CleanRatingsSink(Sink):
    """Parse rating file lines into `ratings`. Later batches take precedence, then later file names within a batch."""

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        source_position = struct("file", "offset", "row_id").alias("place")
        with cached(RATINGS_FORMAT.parse(batch_df)) as parsed_df:
            snapshot.append("quarantine", get_quarantined_lines(parsed_df))
            deduped_df = deduplicate_pairs(
                parsed_df.select(*RATING_KEY_COLUMNS, "rating", "ts", source_position),
                "place",
            )
            snapshot.upsert(
                "ratings",
                deduped_df.drop("place"),
                RATING_KEY_COLUMNS,
                removed=~is_valid(),
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("ratings")


class PopularitySink(Sink):
    """Maintain the count and mean of clean ratings per movie. Log rows may arrive out of order."""

    tuning = _LOW_MEMORY_SORT_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_rating_changelog(stream)

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        updates.POPULARITY.add(snapshot, updates.popularity_changes(batch_df))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(updates.POPULARITY.name).select(
            "movie_id", "rating_count", "avg_rating"
        )


@dataclass(frozen=True)
class ProfilesSink(Sink):
    """Maintain genre preferences per user. Log rows may arrive out of order."""

    catalogue: DataFrame

    tuning = _LOW_MEMORY_SORT_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_rating_changelog(stream)

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        with cached(batch_df):
            updates.PROFILES.add(
                snapshot, updates.profile_changes(batch_df, self.catalogue)
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return profiles_to_preferences(snapshot.read(updates.PROFILES.name))


@dataclass(frozen=True)
class DailyErrorsSink(Sink):
    """Track a model's RMSE and MAE per UTC day. Redelivered ratings are deduplicated."""

    model: FactorModel

    # Avoid the extra RocksDB lookup per new row, which only serves to count keys for the progress report.
    tuning = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(has_ids() & is_valid() & col("ts").between(0, _MAX_TS))
        return valid_df.select(*RATING_KEY_COLUMNS, "rating", "ts").dropDuplicates()

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        day = date_from_unix_date((col("ts") / _SECONDS_PER_DAY).cast("int")).alias(
            "rating_day"
        )
        with cached(batch_df):
            updates.DAILY_ERRORS.add(
                snapshot, metrics.compute_error_sums(self.model.predict(batch_df), day)
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(updates.DAILY_ERRORS.name).select(
            "rating_day", "n_ratings", "rmse", "mae"
        )


@dataclass(frozen=True)
class ResponsesSink(Sink):
    """Store responses to recommendation requests, deduplicating requests by `request_id`."""

    recommender: Recommender

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("kind") == "recommend").dropDuplicates(["request_id"])

    def apply(self, batch_df: DataFrame, snapshot: Snapshot) -> None:
        with cached(batch_df):
            snapshot.append(
                "answers",
                serve_recommend_requests(
                    self.recommender.narrowed_to(batch_df), batch_df
                ),
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("answers")
