"""Tests for factor model accuracy on held-out ratings and consistency across training strategies."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from reelsift.kernels.ridge import RidgeSpec
from reelsift.models import training
from reelsift.models.factors import FactorModel
from reelsift.models.recommender import Recommender
from reelsift.models.training import TrainingSettings, fit_factors, fit_with_checkpoints
from reelsift.operators import least_squares, metrics
from reelsift.plans import baseline, baseline_sql, inputs_sql, serve, serve_sql
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import Store
from tests.datasets import make_edge_case_tables, write_tables
from tests.support import (
    build_model_ctes,
    assert_same_table,
    connect_duckdb,
    fetch_first_row,
    collect_sorted_rows,
)

FAST_SETTINGS = TrainingSettings(n_factors=8, passes=2)
TRAIN_TEST_SPLIT_CTE = f"WITH {inputs_sql.TRAINING_HISTORY_CTE}"


def bias_model_rmse(data_dir):
    metrics_sql = f"{TRAIN_TEST_SPLIT_CTE}, {baseline_sql.BIAS_ESTIMATES_CTE} SELECT {inputs_sql.ERROR_METRIC_EXPRS} FROM estimates"
    return fetch_first_row(connect_duckdb(data_dir), metrics_sql)[0]


def held_out_rmse(spark, model_dir, data_dir):
    model = FactorModel.load(Store(spark, str(model_dir)).latest())
    return (
        metrics.compute_error_metrics(
            model.predict(Inputs(spark, data_dir).split().test)
        )
        .first()
        .rmse
    )


def fetch_clean_ratings(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {inputs_sql.CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating FROM clean"
        )
        .fetchall()
    )


def make_predict_fn(model):
    """Return a plain Python function that computes the model's predicted rating for a user and a movie."""
    weights = {
        (row.side, row.id): (row.bias, np.array(row.factors))
        for row in model.parameters().collect()
    }
    cold_start_weights = (0.0, np.zeros(model.n_factors))

    def predict(user_id, movie_id):
        user_weights = weights.get(("user", user_id), cold_start_weights)
        movie_weights = weights.get(("movie", movie_id), cold_start_weights)
        return float(
            np.clip(
                model.mean
                + user_weights[0]
                + movie_weights[0]
                + user_weights[1] @ movie_weights[1],
                1,
                5,
            )
        )

    return predict


def assert_same_model(actual, expected):
    assert_same_table(
        actual.parameters().toArrow(), expected.parameters().toArrow(), tolerance=1e-3
    )


@pytest.fixture(scope="module")
def odd_ratings(spark, odd_data):
    return Inputs(spark, odd_data).stored_ratings()


@pytest.fixture(scope="module")
def odd_model(odd_ratings):
    return fit_factors(odd_ratings, FAST_SETTINGS)


def test_training_accepts_int_ids_and_ratings(spark):
    ratings_df = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 1), (2, 1, 4)], "user_id int, movie_id int, rating int"
    )
    assert (
        metrics.compute_error_metrics(
            fit_factors(ratings_df, FAST_SETTINGS).predict(ratings_df)
        )
        .first()
        .rmse
        < 0.5
    )


@pytest.mark.usefixtures("as_if_large")
def test_fitting_skewed_users_separately_does_not_change_model(odd_ratings, odd_model):
    assert_same_model(fit_factors(odd_ratings, FAST_SETTINGS), odd_model)


def test_block_count_does_not_change_model(odd_ratings, odd_model, monkeypatch):
    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 50)
    monkeypatch.setattr(training, "MAX_TASKS", 4)
    monkeypatch.setattr(least_squares, "MAX_FAN_IN", 3)
    assert_same_model(fit_factors(odd_ratings.repartition(5), FAST_SETTINGS), odd_model)


def test_tree_reduce_limits_fan_in_for_movie_rated_in_every_block(spark, monkeypatch):
    original_merge = least_squares.merge_terms
    spec = RidgeSpec(2, 0.1)

    def merge_with_fan_in_check(batches, spec):
        batches = list(batches)
        assert sum(map(len, batches)) <= 3
        return original_merge(batches, spec)

    monkeypatch.setattr(least_squares, "MAX_FAN_IN", 3)
    monkeypatch.setattr(least_squares, "merge_terms", merge_with_fan_in_check)
    terms_df = spark.range(0, 12, 1, 12).selectExpr(
        "7L AS id", "1L AS n_ratings", "unhex(repeat('00', 16)) AS numbers"
    )
    assert collect_sorted_rows(
        least_squares.tree_reduce_terms(terms_df, spec, 12, 12), "id", "n_ratings"
    ) == [(7, 6), (7, 6)]


def test_cache_eviction_does_not_change_model(spark, odd_ratings, odd_model, tmp_path):
    store = Store(spark, str(tmp_path))
    model = fit_with_checkpoints(
        odd_ratings,
        store,
        FAST_SETTINGS,
        save_every=1,
        on_save=lambda *_: spark.catalog.clearCache(),
    )
    assert_same_model(model, odd_model)


def test_training_resumes_from_last_complete_checkpoint(
    spark, odd_ratings, odd_model, tmp_path
):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        fit_with_checkpoints(
            odd_ratings,
            store,
            FAST_SETTINGS,
            save_every=1,
            on_save=mock.Mock(side_effect=[None, InterruptedError]),
        )
    assert store.latest().notes["passes_done"] == 1

    on_save = mock.Mock()
    assert_same_model(
        fit_with_checkpoints(
            odd_ratings, store, FAST_SETTINGS, save_every=1, on_save=on_save
        ),
        odd_model,
    )
    assert [call.args[1] for call in on_save.call_args_list] == [2]

    with pytest.raises(ValueError, match="other settings or ratings"):
        fit_with_checkpoints(odd_ratings, store, replace(FAST_SETTINGS, seed=1))
    with pytest.raises(ValueError, match="other settings or ratings"):
        fit_with_checkpoints(
            odd_ratings.replace(2, 777, "movie_id"), store, FAST_SETTINGS
        )
    with pytest.raises(ValueError, match="other settings or ratings"):
        fit_with_checkpoints(
            odd_ratings.withColumn("rating", 6 - odd_ratings.rating),
            store,
            FAST_SETTINGS,
        )


def test_requests_are_served_from_published_model_without_ratings_log(
    spark, odd_data, tmp_path
):
    model_dir = str(tmp_path / "model")
    with Store(spark, model_dir).publish() as snapshot:
        inputs = Inputs(spark, odd_data)
        model = Recommender.train(
            inputs.stored_ratings(), inputs.catalogue(), snapshot, FAST_SETTINGS
        ).factors
    data_dir = write_tables(
        tmp_path / "data", {"requests": make_edge_case_tables()["requests"]}
    )
    predict = make_predict_fn(model)
    for row in serve.predict_ratings(spark, data_dir, model_dir).collect():
        assert row.predicted_rating == pytest.approx(
            predict(row.user_id, row.movie_id), abs=1e-6
        )

    # The reference SQL uses a mean of 3.5 for unknown users.
    with Store(spark, model_dir).publish() as snapshot:
        model = replace(model, mean=3.5).save(snapshot)
    connection = connect_duckdb(odd_data)
    for job, sql in (
        (serve.explain_requests, serve_sql.EXPLANATIONS),
        (serve.serve_recommendation_requests, serve_sql.RECOMMENDATION_RESPONSES),
    ):
        expected = connection.sql(
            f"WITH {build_model_ctes(connection, model)} FROM ({sql})"
        ).to_arrow_table()
        assert_same_table(
            job(spark, data_dir, model_dir=model_dir).toArrow(),
            expected,
            tolerance=1e-6,
        )


@pytest.mark.parametrize("large", [False, True])
def test_joint_biases_match_closed_form_solution(spark, odd_data, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    rating_rows = fetch_clean_ratings(odd_data)
    bias_keys = sorted(
        {("user", user_id) for user_id, _, _ in rating_rows}
        | {("movie", movie_id) for _, movie_id, _ in rating_rows}
    )
    design_matrix = np.array(
        [
            [key in (("user", user_id), ("movie", movie_id)) for key in bias_keys]
            for user_id, movie_id, _ in rating_rows
        ],
        float,
    )
    ratings = np.array([rating for _, _, rating in rating_rows])
    biases = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(len(bias_keys)),
        design_matrix.T @ (ratings - ratings.mean()),
    )

    baselines = (pytest.approx(ratings.mean() + bias, abs=1e-8) for bias in biases)
    expected = [
        (*key, count, value)
        for key, count, value in zip(bias_keys, design_matrix.sum(axis=0), baselines)
    ]
    assert (
        collect_sorted_rows(baseline.fit_biases_to_convergence(spark, odd_data))
        == expected
    )
