"""Apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsift.sources.store import Store, Snapshot

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_STREAM_START_LOCK = Lock()


def start_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Snapshot], None],
    trigger_interval: str | None = None,
    n_partitions: int | None = None,
    stream_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch(batch_df, snapshot)` for each micro-batch.

    The query runs every `trigger_interval` or, if omitted, until all available input is processed.
    A batch's writes are published as one snapshot together with its batch id. After a restart, Spark
    replays the unfinished batch, which is applied only if it was not already published.
    `n_partitions` is fixed permanently by the first start and defaults to the session's shuffle partitions.
    `stream_settings` holds Spark settings for this query only; values set on the session take precedence.
    """

    def publish_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().notes.get("batch_id", -1):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publish() as snapshot:
            process_batch(batch_df, snapshot)
            snapshot.notes["batch_id"] = batch_id

    writer = stream_df.writeStream.foreachBatch(publish_batch_once).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )

    # Late data is always accepted, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
    defaults = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER, **(stream_settings or {})}
    settings = {
        key: store.spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if n_partitions:
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    with _override_startup_conf(store.spark, settings):
        return writer.start()


@contextmanager
def _override_startup_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    with _STREAM_START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
