"""Tests that approximate jobs stay within their documented error bounds."""

import random
from dataclasses import replace
from itertools import product
from math import sqrt

import pytest

from reelsift.plans import (
    describe,
    describe_sql,
    evaluate,
    evaluate_sql,
    recommend,
    recommend_sql,
)
from reelsift.plans.inputs import Inputs
from tests.datasets import movie, write_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    fetch_first_row,
    collect_sorted_rows,
)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_distinct_counts_are_within_three_percent(spark, data, request):
    data_dir = request.getfixturevalue(data)
    approx_stats = describe.approx_dataset_statistics(spark, data_dir).first()
    counts_sql = """
        SELECT count(*), avg(rating), count(DISTINCT user_id), count(DISTINCT movie_id),
               count(DISTINCT (user_id, movie_id))
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5"""
    exact_stats = fetch_first_row(connect_duckdb(data_dir), counts_sql)
    assert approx_stats[:2] == pytest.approx(exact_stats[:2])
    assert approx_stats[2:5] == pytest.approx(exact_stats[2:], rel=0.03)
    assert approx_stats.sparsity == pytest.approx(
        1 - approx_stats.n_pairs / (approx_stats.n_users * approx_stats.n_movies)
    )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_percentiles_are_within_rank_error_bound(spark, data, request):
    data_dir = request.getfixturevalue(data)
    activity = connect_duckdb(data_dir).sql(describe_sql.ACTIVITY_COUNTS).fetchall()
    percentiles = collect_sorted_rows(
        describe.approx_activity_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in percentiles] == list(
        product(["movie", "user"], [10, 25, 50, 75, 90, 99])
    )
    for entity_type, percentile, n_ids, n_ratings in percentiles:
        counts = sorted(
            count
            for row_entity_type, _, count in activity
            if row_entity_type == entity_type
        )
        ranks = [
            rank for rank, count in enumerate(counts, start=1) if count == n_ratings
        ]
        assert n_ids == len(counts)
        assert (
            min(abs(rank - n_ids * percentile / 100) for rank in ranks)
            <= 0.002 * n_ids + 1
        )


def test_approx_jobs_handle_empty_input(spark, empty_data):
    assert collect_sorted_rows(
        describe.approx_dataset_statistics(spark, empty_data)
    ) == [(0, None, 0, 0, 0, None)]
    assert describe.approx_activity_quantiles(spark, empty_data).isEmpty()
    assert recommend.approx_recommend_collaborative(spark, empty_data).isEmpty()
    assert collect_sorted_rows(evaluate.approx_list_quality(spark, empty_data)) == [
        ("Precision@10", 0, 0),
        ("Recall@10", 0, 0),
    ]


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_recommendations_have_high_recall(spark, data, request):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    connection.register(
        "quick", recommend.approx_recommend_collaborative(spark, data_dir).toArrow()
    )
    connection.register(
        "exact", recommend.recommend_collaborative(spark, data_dir).toArrow()
    )
    connection.register("rated", Inputs(spark, data_dir).ratings().toArrow())

    def fetch_scalar(sql):
        return fetch_first_row(connection, sql)[0]

    ranks_sql = "SELECT list((user_id, rank) ORDER BY user_id, rank) FROM {}"
    assert fetch_scalar(ranks_sql.format("quick")) == fetch_scalar(
        ranks_sql.format("exact")
    )
    assert (
        fetch_scalar("SELECT count(*) FROM quick JOIN rated USING (user_id, movie_id)")
        == 0
    )
    assert fetch_scalar(
        """SELECT bool_and(quick.predicted_rating = exact.predicted_rating)
        FROM quick JOIN exact USING (user_id, movie_id)"""
    )
    recall = fetch_scalar(
        """SELECT avg((quick.predicted_rating >= exact.predicted_rating)::INT)
        FROM quick JOIN exact USING (user_id) WHERE exact.rank = 10"""
    )
    assert recall >= 0.95
    if data == "medium_data":
        assert (
            recall < 1
        ), "with this many movies only some clusters should have been probed"


def test_recommendations_are_exact_when_catalogue_is_too_small_for_probing(
    spark, odd_data
):
    inputs = Inputs(spark, odd_data)
    recommendations_df = replace(inputs.recommender(), recall=0.97).recommend(
        inputs.user_ids(), method="collaborative"
    )
    assert_matches_sql(
        recommendations_df, recommend_sql.COLLABORATIVE_RECOMMENDATIONS, odd_data
    )


def test_approx_list_quality_is_exact_when_sample_covers_all_users(spark, small_data):
    exact = {
        row[0]: row
        for row in connect_duckdb(small_data)
        .sql(evaluate_sql.QUALITY_BY_METHOD)
        .fetchall()
    }["content"]
    _, n_users, precision, recall, _ = exact
    metrics = collect_sorted_rows(evaluate.approx_list_quality(spark, small_data))
    assert [row[:2] for row in metrics] == [
        ("Precision@10", n_users),
        ("Recall@10", n_users),
    ]
    assert [row[2] for row in metrics] == pytest.approx([precision, recall])


def test_sampled_list_quality_is_within_error_bound_that_excludes_zero(spark, tmp_path):
    # Each user likes a few of the 24 movies, so about half of the held-out movies are recommended.
    rng = random.Random(1)
    pairs = [
        (user_id, movie_id)
        for user_id in range(4000)
        for movie_id in rng.sample(range(24), 6)
    ]
    ratings = [(seq, *pair, 5.0, 0) for seq, pair in enumerate(pairs)]
    data_dir = write_tables(
        tmp_path,
        {"ratings": ratings, "movies": [movie(n, f"M{n}", "Drama") for n in range(24)]},
    )
    _, n_users, precision, recall = evaluate.evaluate_sampled_users(
        spark, data_dir, sample_size=4000
    ).first()

    # This error bound requires a sample of 625 users. A value between 0 and 1 with mean m has a variance below m.
    assert n_users > 4 * 625
    sampled = collect_sorted_rows(
        evaluate.approx_list_quality(spark, data_dir, error=0.2)
    )
    for (_, _, estimate), mean in zip(sampled, (precision, recall), strict=True):
        assert 0 < abs(estimate - mean) <= 0.2 * sqrt(mean) < mean


def test_full_sample_matches_exact_metrics_for_collaborative_method(spark, odd_data):
    exact = {
        row[0]: row[1:4]
        for row in connect_duckdb(odd_data)
        .sql(evaluate_sql.QUALITY_BY_METHOD)
        .fetchall()
    }
    sampled = evaluate.evaluate_sampled_users(
        spark, odd_data, sample_size=10_000, method="collaborative"
    ).first()
    assert sampled[1:] == pytest.approx(exact["collaborative"]) != exact["content"]
