"""Tests for the split, row numbering, pivot and join operators on deliberately skewed data."""

import json
import math
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id, when

from reelsift.operators import ordering
from reelsift.operators.joins import lookup_join, prefilter, split_by_keys
from reelsift.operators.ordering import number_rows, number_within_groups
from reelsift.operators.splitting import mark_exact_split
from reelsift.plans import tasks
from reelsift.sources import workspace
from tests.datasets import write_tables
from tests.support import collect_sorted_rows


def make_skewed_df(spark, n_rows, hot_key):
    """Build a DataFrame with a unique `id` and with `key` set to `hot_key` in a third of the rows."""
    return spark.range(n_rows).withColumn(
        "key", when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    "n_rows, share, n_test",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (20_001, 0.2, 4001)],
)
def test_split_produces_exact_test_size(spark, n_rows, share, n_test, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    ratings_df = spark.range(n_rows).selectExpr("id % 7 AS user_id", "id AS movie_id")
    assert mark_exact_split(ratings_df, share).where("is_test").count() == n_test


def test_split_is_uniform_and_independent_of_order_and_partitioning(spark):
    ratings_df = spark.range(40_000).selectExpr(
        "id % 4 AS user_id", "id DIV 4 AS movie_id"
    )
    split_df = mark_exact_split(ratings_df)
    assert split_df.exceptAll(
        mark_exact_split(ratings_df.orderBy(desc("movie_id")).repartition(7))
    ).isEmpty()
    assert all(
        0.18 < fraction < 0.22
        for _, fraction in split_df.groupBy("user_id")
        .agg(expr("avg(int(is_test))"))
        .collect()
    )
    assert not split_df.exceptAll(mark_exact_split(ratings_df, seed=1)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [4, None])
def test_salted_lookup_matches_plain_join(spark, how, hot_key):
    skewed_df = make_skewed_df(spark, 300, hot_key)
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "id * 10 AS value")
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [4, None])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    joined_df = lookup_join(
        make_skewed_df(spark, 9_000, hot_key),
        spark.range(9_000).selectExpr("id AS key", "id AS value"),
        "key",
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max("value"))
        .collect()
    )
    assert max(row["size"] for row in partition_sizes) < 1.5 * 9_000 / 16


@pytest.mark.usefixtures("as_if_large")
def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter(
        spark.range(-50_000, 50_000), spark.range(-50_000, 50_000, 100)
    )
    assert filtered_df.where("id % 100 = 0").count() == 1_000
    assert filtered_df.count() < 1_020


@pytest.mark.parametrize(
    ("threshold", "n_keys"), [("10m", 10), ("-1", 10), ("-1", 1_000)]
)
def test_split_by_keys_assigns_each_row_to_exactly_one_output(
    spark, configure, threshold, n_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(100).selectExpr("nullif(id, 99) AS id", "id AS word", "id AS bits")
    candidates, unmatched = (
        [row["word"] for row in part_df.collect()]
        for part_df in split_by_keys(df, spark.range(n_keys))
    )
    assert sorted(candidates + unmatched) == list(range(100))
    assert set(range(min(n_keys, 99))) <= set(candidates)


@pytest.mark.parametrize("runs_per_task", [2, 100])
def test_row_numbers_are_consecutive_across_partitions(
    spark, configure, monkeypatch, runs_per_task
):
    monkeypatch.setattr(ordering, "MAX_RUNS_PER_TASK", runs_per_task)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    skewed_df = make_skewed_df(spark, 600, -1)
    numbered_df = number_rows(skewed_df, [desc("id")], "place", start=0)
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (i, 599 - i) for i in range(600)
    ]
    ranked_df = number_within_groups(skewed_df, ["key"], ["id"])
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (i, 1 if i % 3 else i // 3 + 1) for i in range(600)
    ]


@pytest.mark.parametrize("n_rows", [0, 300])
def test_multilevel_prefix_sums_do_not_collect_to_driver(spark, monkeypatch, n_rows):
    monkeypatch.setattr(ordering, "MAX_RUNS_PER_TASK", 3)
    df = spark.range(n_rows)
    sum_exprs = {"place": lit(1), "total": col("id") % 7 - 2}
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas"):
            patch.setattr(type(df), action, None)
        summed_df = ordering.add_prefix_sums(df, ["id"], sum_exprs, n_tasks=12)
    assert collect_sorted_rows(summed_df) == [
        (i, i, sum(j % 7 - 2 for j in range(i))) for i in range(n_rows)
    ]


def test_overlapping_jobs_restore_session_config(spark):
    original_value = spark.conf.get(workspace._SHUFFLE_CLEANUP_KEY)
    first_job = ExitStack()
    second_job = ExitStack()
    first_job.enter_context(workspace.working_tables(spark))
    second_job.enter_context(workspace.working_tables(spark))
    first_job.close()
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP_KEY) == "true"
    second_job.close()
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP_KEY) == original_value == "false"


def test_tasks_are_written_as_json_in_priority_order(
    spark, small_data, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = collect_sorted_rows(
        tasks.priority_sort(spark, small_data, str(tmp_path)), "position", "o_orderkey"
    )
    files = sorted(Path(tmp_path, "tasks").glob("*/part-*"))
    written_tasks = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert [
        (task["position"], task["o_orderkey"]) for task in written_tasks
    ] == expected
