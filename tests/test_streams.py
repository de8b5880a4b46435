"""Streaming jobs process each row exactly once, regardless of where they are interrupted."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from reelsift.operators.profiles import profiles_to_preferences
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import Store
from reelsift.sources.tables import SCHEMAS
from reelsift.streaming import changes, jobs, jobs_sql, sinks
from tests.datasets import NAN
from tests.support import assert_matches_sql, collect_sorted_rows

STREAMS = {
    jobs.stream_clean_ratings: ("ratings", jobs_sql.CLEAN_RATINGS_FROM_LINES),
    jobs.stream_movie_popularity: ("popularity", jobs_sql.MOVIE_RATING_STATS),
    jobs.stream_user_profiles: ("profiles", jobs_sql.GENRE_PREFERENCES),
    jobs.stream_prediction_errors: ("daily_errors", jobs_sql.DAILY_ERRORS),
    jobs.stream_recommendation_requests: ("answers", jobs_sql.RECOMMENDATION_ANSWERS),
}


def inject_stream_failure(batch_id, after_publish):
    """Fail a stream once the given batch is written, either just before or just after it is published."""
    original_publish = Store.publish

    @contextmanager
    def failing_publish(store):
        with original_publish(store) as snapshot:
            yield snapshot
            if not after_publish and snapshot.notes.get("batch_id") == batch_id:
                raise InterruptedError("stopped by the test")
        if snapshot.notes.get("batch_id") == batch_id:
            raise InterruptedError("stopped by the test")

    return mock.patch.object(Store, "publish", failing_publish)


def stream_ratings_to_sink(sink, spark, base_dir, ratings):
    """Append ratings to the source and stream them into a sink. Return its stored rows and the last batch's progress."""
    input_dir = str(base_dir / "inbox")
    store = Store(spark, str(base_dir / "store"))
    spark.createDataFrame(ratings, SCHEMAS["ratings"]).write.mode("append").parquet(
        input_dir
    )
    query = sink.start(
        spark.readStream.schema(SCHEMAS["ratings"]).parquet(input_dir), store
    )
    query.awaitTermination()
    return collect_sorted_rows(sink.result(store.latest())), query.lastProgress


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_from_failures_before_and_after_publish(
    spark, odd_data, tmp_path, job
):
    for after_publish in (False, True):
        with inject_stream_failure(1, after_publish), pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            job(spark, odd_data, str(tmp_path))
    columns, (table, sql) = job(spark, odd_data, str(tmp_path)).columns, STREAMS[job]
    snapshot = Store(spark, str(tmp_path)).latest()
    stored_df = (
        profiles_to_preferences(snapshot.read(table))
        if table == "profiles"
        else snapshot.read(table)
    )
    assert_matches_sql(stored_df.select(columns), sql, odd_data)
    assert snapshot.notes["batch_id"] == 2

    job(spark, odd_data, str(tmp_path))
    assert Store(spark, str(tmp_path)).latest().tables == snapshot.tables


def test_later_batches_update_and_retract_earlier_ratings(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "store"))

    def process_batch(*rows):
        spark.createDataFrame(
            [(*row, 0) for row in rows], SCHEMAS["ratings"]
        ).write.mode("append").parquet(input_dir)
        return collect_sorted_rows(
            sinks.PopularitySink().catch_up(
                spark.readStream.schema(SCHEMAS["ratings"]).parquet(input_dir), store
            )
        )

    assert process_batch((10, 1, 100, 5.0), (11, 2, 100, 3.0), (12, 1, 200, 4.0)) == [
        (100, 2, 4.0),
        (200, 1, 4.0),
    ]
    update = (20, 1, 100, 1.0)
    retraction = (21, 1, 200, None)
    assert process_batch(update, retraction) == [(100, 2, 2.0)]
    late_row = (15, 1, 200, 5.0)
    assert process_batch(late_row, update) == [(100, 2, 2.0)]


def test_state_bytes_read_per_batch_stay_flat_when_history_grows_tenfold(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "store"))

    def measure_state_bytes_read(users_df, seq):
        ratings_df = users_df.selectExpr(
            f"{seq}L AS seq", "id AS user_id", "explode(sequence(1L, 5L)) AS movie_id"
        )
        ratings_df.selectExpr("*", f"{seq}D AS rating", "0L AS ts").write.mode(
            "append"
        ).parquet(input_dir)
        query = sinks.PopularitySink().start(
            spark.readStream.schema(SCHEMAS["ratings"]).parquet(input_dir), store
        )
        query.awaitTermination()
        return (
            query.recentProgress[0]
            .stateOperators[0]
            .customMetrics["rocksdbTotalBytesRead"]
        )

    measure_state_bytes_read(spark.range(10_000), seq=1)
    baseline_bytes = measure_state_bytes_read(spark.range(0, 10_000, 2), seq=2)
    measure_state_bytes_read(spark.range(10_000, 100_000), seq=3)
    assert (
        0
        < measure_state_bytes_read(spark.range(0, 10_000, 2), seq=4)
        < 1.01 * baseline_bytes
    )
    expected_mean = (5_000 * 4 + 5_000 * 1 + 90_000 * 3) / 100_000
    assert collect_sorted_rows(sinks.PopularitySink().result(store.latest())) == [
        (movie_id, 100_000, expected_mean) for movie_id in range(1, 6)
    ]


def test_stateful_processor_is_called_once_per_512_consecutive_users(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"

    class CallLoggingProcessor(changes.NewestRatings):
        def handleInputRows(self, *args):
            with call_log.open("a") as log_file:
                log_file.write(".")
            return super().handleInputRows(*args)

    monkeypatch.setattr(changes, "NewestRatings", CallLoggingProcessor)
    stored_rows, _ = stream_ratings_to_sink(
        sinks.PopularitySink(),
        spark,
        tmp_path,
        [(user_id, user_id, 1, 4.0, 0) for user_id in range(2_048)],
    )
    assert stored_rows == [(1, 2_048, 4.0)]
    assert len(call_log.read_text()) == 4


def test_edge_case_rows_are_isolated_by_key_within_a_state_group(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(changes, "_MAX_GROUPS", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    min_long, max_long = -(2**63), 2**63 - 1

    def process_batch(*rows):
        return stream_ratings_to_sink(
            sinks.PopularitySink(), spark, tmp_path, [(*row, 0) for row in rows]
        )[0]

    # The boundary IDs and corrupt rows are synthetic test data.
    boundary_rows = [
        (min_long, min_long, max_long, 1.0),
        (2, max_long, max_long, 2.0),
        (3, max_long - 1, max_long, 3.0),
        (4, -1, min_long, 4.0),
    ]
    invalid_rows = [
        (5, None, 7, 3.0),
        (6, 7, None, 3.0),
        (7, 7, 7, NAN),
        (8, 39, 7, None),
    ]
    assert process_batch() == []
    assert process_batch(*boundary_rows, *invalid_rows, *boundary_rows) == [
        (min_long, 1, 4.0),
        (max_long, 3, 2.0),
    ]
    hot_key_rows = [(seq, 39, 7, 1.0 + seq % 5) for seq in range(10, 30)]
    update = (max_long, min_long, max_long, 4.0)
    retraction = (9, -1, min_long, 0.0)
    late_row = (1, 7, 7, 1.0)
    assert process_batch(
        *hot_key_rows, update, retraction, late_row, *boundary_rows
    ) == [(7, 1, 5.0), (max_long, 3, 3.0)]


def test_daily_errors_deduplicate_with_one_state_lookup_per_valid_row(
    spark, empty_data, tmp_path
):
    sink = sinks.DailyErrorsSink(Inputs(spark, empty_data).stored_model())

    def process_batch(*rows):
        stored_rows, progress = stream_ratings_to_sink(
            sink, spark, tmp_path, [(seq, *row) for seq, row in enumerate(rows)]
        )
        return stored_rows, progress.stateOperators[0].customMetrics["rocksdbGetCount"]

    valid_rows = [(user_id, 1, 4.5, 0) for user_id in range(100)]
    first_day_metrics = (date(1970, 1, 1), 100, 1.0, 1.0)
    # The corrupt rows are synthetic test data.
    invalid_rows = [
        (None, 1, 4.0, 0),
        (1, None, 4.0, 0),
        (1, 1, None, 0),
        (1, 1, NAN, 0),
        (1, 1, 4.0, None),
    ]
    assert process_batch()[0] == []
    assert process_batch(*valid_rows, *invalid_rows) == ([first_day_metrics], 100)
    next_day_rating = (0, 1, 1.5, 86_400)
    assert process_batch(*valid_rows, next_day_rating, next_day_rating)[0] == [
        first_day_metrics,
        (date(1970, 1, 2), 1, 2.0, 2.0),
    ]
