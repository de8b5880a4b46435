"""Tests for publishing, merging and refreshing stored tables."""

import json
from unittest import mock

import pytest
from pyspark.sql.functions import expr, lit

from reelsift.functions.genres import genre_names
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.profiles import profiles_to_preferences
from reelsift.plans import inputs_sql, refresh, refresh_sql
from reelsift.sources import store as stores
from reelsift.sources.store import Store
from reelsift.sources.tables import read_table
from reelsift.sources.workspace import materialize, get_shared_dir
from tests.datasets import write_tables
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_interrupted_publish_leaves_previous_snapshot_readable(spark, store):
    original_df = store.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.publish() as snapshot:
        snapshot.write("numbers", spark.range(5))
        raise InterruptedError
    assert store.latest().read("numbers").count() == 2

    store.write("numbers", spark.range(3))
    assert (store.latest().read("numbers").count(), original_df.count()) == (3, 2)


def test_concurrent_writer_cannot_overwrite_snapshot(spark, store):
    with pytest.raises(FileExistsError), store.publish() as snapshot:
        snapshot.write("numbers", spark.range(5))
        store.write("numbers", spark.range(2))
    assert store.latest().read("numbers").count() == 2


@pytest.mark.parametrize("size, rewritten", [(3, True), (100_000, False)])
def test_upserts_are_applied_and_compact_only_when_changes_outgrow_base_table(
    spark, store, monkeypatch, size, rewritten
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 2)
    store.write("latest", spark.range(3 - size, 3).withColumn("step", lit(-1)))
    initial_folders = store.latest().folders("latest")
    for step in range(4):
        with store.publish() as snapshot:
            updates_df = spark.range(step + 1, step + 3).withColumn("step", lit(step))
            snapshot.upsert("latest", updates_df, ["id"], removed=expr("step = 1"))
    assert collect_sorted_rows(store.latest().read("latest").filter("id >= 0")) == [
        (0, -1),
        (1, 0),
        (3, 2),
        (4, 3),
        (5, 3),
    ]
    assert (store.latest().folders("latest") != initial_folders) == rewritten


def test_key_lookup_skips_pages_and_base_table_is_not_shuffled(spark, store, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    configure("spark.sql.adaptive.enabled", "false")
    history_df = spark.range(600_000).selectExpr(
        "id * 7919 % 60000 AS user_id", "id AS movie_id", "1.0D AS rating"
    )
    updates_df = materialize(
        history_df.filter("movie_id IN (5, 70000)").withColumn("rating", lit(2.0))
    )
    with store.publish() as snapshot:
        for df in (history_df, updates_df):
            snapshot.upsert("ratings", df, ["user_id", "movie_id"])

    matched_df = store.latest().read("ratings", updates_df.drop("rating"))
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(updates_df)
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = [
        scans.apply(index).metrics().get("numOutputRows")
        for index in range(scans.size())
    ]
    assert (
        0
        < sum(metric.get().value() for metric in row_metrics if metric.isDefined())
        < 150_000
    )
    plan = (
        store.latest().read("ratings")._jdf.queryExecution().executedPlan().toString()
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_each_update_batch_publishes_separate_snapshot(spark, tmp_path):
    updates = [
        (seq, 1, seq, 4.0, 0, batch_no) for seq, batch_no in enumerate([100, 2, 1, 3])
    ]
    data_dir = write_tables(tmp_path / "data", {"rating_updates": updates})
    assert (
        refresh.merge_rating_updates(spark, data_dir, str(tmp_path / "out")).count()
        == 4
    )
    manifests = sorted((tmp_path / "out" / "_versions").glob("[0-9]*.json"))
    assert [
        json.loads(path.read_text())["notes"].get("batch_no") for path in manifests
    ] == [None, 1, 2, 3, 100]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


@pytest.mark.parametrize(
    "job, sql",
    [
        (refresh.merge_rating_updates, refresh_sql.MERGED_RATINGS),
        (refresh.merge_movie_updates, refresh_sql.MERGED_MOVIES),
    ],
    ids=["ratings", "movies"],
)
def test_merging_updates_is_idempotent(spark, odd_data, store, job, sql):
    job(spark, odd_data, store.root)
    initial_tables = store.latest().tables
    result_df = job(spark, odd_data, store.root)
    assert store.latest().tables == initial_tables
    stored_df = store.latest().read(
        "ratings" if "ratings" in initial_tables else "movies"
    )
    stored_df = (
        stored_df.withColumn("genres", genre_names())
        if "genres" in result_df.columns
        else stored_df
    )
    assert_matches_sql(stored_df.select(result_df.columns), sql, odd_data)


def test_refreshed_profiles_match_full_recompute(spark, odd_data, store):
    recompute_sql = f"WITH {refresh_sql.MERGED_HISTORY}, {inputs_sql.PREFERENCES_CTE} SELECT * FROM preferences"
    for _ in range(2):
        refresh.refresh_user_profiles(spark, odd_data, store.root)
        assert_matches_sql(
            profiles_to_preferences(store.latest().read("profiles")),
            recompute_sql,
            odd_data,
        )


def test_refreshed_recommendations_match_full_recompute(spark, odd_data, store):
    refresh.refresh_content_recommendations(spark, odd_data, store.root)
    stored_df = explode_with_rank(store.latest().read("content_lists"), "content")
    recompute_sql = f"""WITH {refresh_sql.MERGED_HISTORY}, {inputs_sql.ALL_USERS_CTE}, {inputs_sql.content_lists()}
        SELECT user_id, rank, movie_id, score, source FROM content"""
    assert_matches_sql(
        stored_df.select("user_id", "rank", "movie_id", "score", "source"),
        recompute_sql,
        odd_data,
    )
