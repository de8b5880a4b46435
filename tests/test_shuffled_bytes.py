"""Tests that training and scoring keep wide rows out of shuffles and temporary tables without changing results."""

from dataclasses import replace
from unittest import mock

import pytest

from reelsift.models import serving, training
from reelsift.models.grids import fit_grid
from reelsift.models.training import TrainingSettings
from reelsift.operators.overlay import REMOVED, STEP, apply_changes
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import Snapshot, create_temp_snapshot
from reelsift.sources.workspace import materialize
from tests.datasets import write_tables
from tests.support import assert_same_table, collect_sorted_rows

SINGLE_PASS_SETTINGS = TrainingSettings(n_factors=6, passes=1)


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate four ratings per user, mostly for four popular movies. Other movies have two or ten ratings each."""
    movie_id_expr = "CASE WHEN id < 8 THEN 100 + id % 4 WHEN id < 48 THEN 200 + id % 4 ELSE id % 4 END AS movie_id"
    return spark.range(4_800).selectExpr(
        "id DIV 4 AS user_id", movie_id_expr, "1d + id % 7 % 5 AS rating"
    )


@pytest.fixture
def many_lanes(monkeypatch):
    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 400)
    monkeypatch.setattr(training, "MAX_LANE_BLOCKS", 1)
    monkeypatch.setattr(training, "_SHORT_PASS_RATINGS", 0)


@pytest.fixture
def user_tables():
    """Yield a callable that returns the number of user factor tables written so far."""
    with mock.patch.object(
        Snapshot, "_put", autospec=True, side_effect=Snapshot._put
    ) as put_spy:
        yield lambda: sum(
            call.args[1] == "user_factors" for call in put_spy.call_args_list
        )


def test_grid_with_twelve_lanes_shuffles_at_most_two_terms_per_movie(
    ratings, request, monkeypatch
):
    grid = [SINGLE_PASS_SETTINGS, replace(SINGLE_PASS_SETTINGS, n_factors=2)]
    original_solve = training.solve_by_id
    max_term_counts = []
    expected = [model.parameters().toArrow() for model in fit_grid(ratings, grid)]

    def count_and_solve(terms_df, *args):
        max_term_counts.append(
            terms_df.groupBy("model", "id").count().selectExpr("max(count)").first()[0]
        )
        return original_solve(terms_df, *args)

    request.getfixturevalue("many_lanes")
    monkeypatch.setattr(training, "solve_by_id", count_and_solve)
    for model, parameters in zip(fit_grid(ratings, grid), expected, strict=True):
        assert_same_table(model.parameters().toArrow(), parameters, tolerance=1e-4)
    assert max_term_counts == [2]


def test_unsaved_model_predictions_match_saved_model(spark, ratings, monkeypatch):
    (model,) = fit_grid(ratings, [replace(SINGLE_PASS_SETTINGS, n_factors=30)])
    id_exprs = [
        "int(nullif(id % 50 * 30, 60)) AS user_id",
        "nullif(id % 7 + id % 3 * 100, 3) AS movie_id",
    ]
    pairs_df = spark.range(2_000).selectExpr(
        "id % 2 AS bias", *id_exprs, "timestamp_seconds(id % 5) AS asked_at"
    )
    expected = collect_sorted_rows(
        model.save(create_temp_snapshot(spark)).predict(pairs_df)
    )
    assert collect_sorted_rows(model.predict(pairs_df)) == expected
    assert collect_sorted_rows(model.predict(pairs_df.filter("bias > 1"))) == []

    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 100)
    assert collect_sorted_rows(model.predict(pairs_df)) == expected


def test_apply_changes_avoids_shuffling_unchanged_rows_with_auto_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    base_df = materialize(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    )
    metadata_exprs = [f"id = 3 AS {REMOVED}", f"1L AS {STEP}"]
    changes_df = materialize(
        spark.range(-1, 5).selectExpr(
            "nullif(id, 0) AS key", "-7L AS value", *metadata_exprs
        )
    )
    merged_df = apply_changes(base_df, changes_df, ["key"])
    expected = dict.fromkeys([-1, None, 1, 2, 4], -7) | {
        key: key for key in range(5, 20_000)
    }
    assert len(rows := merged_df.collect()) == len(expected) and dict(rows) == expected

    def count_shuffled_rows(node):
        shuffle_metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
        )

    assert 0 < count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan()) < 100


def test_user_factors_are_filtered_per_request_type(spark, odd_data):
    recommender = Inputs(spark, odd_data).recommender()
    (predict_user_id,), (explain_user_id,), *_ = collect_sorted_rows(
        recommender.factors.users, "user_id"
    )
    schema = "request_id bigint, kind string, user_id bigint, movie_id bigint, top_n int, method_name string"
    requests_df = spark.createDataFrame(
        [
            (1, "predict", predict_user_id, 1, None, None),
            (2, "explain", explain_user_id, 1, None, None),
        ],
        schema,
    )
    with mock.patch.object(serving, "_predict", wraps=serving._predict) as predict_spy:
        serving.serve_requests(recommender, requests_df)
    assert collect_sorted_rows(
        predict_spy.call_args.args[0].factors.users, "user_id"
    ) == [(predict_user_id,)]
