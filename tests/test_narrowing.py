"""Tests that an unsaved model solves factors only for the requested users and processes only their blocks."""

from unittest import mock

import pytest

from reelsift.models import training
from reelsift.models.recommender import Recommender
from reelsift.models.training import TrainingSettings, fit_factors
from reelsift.plans.inputs import Inputs
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(2_400).selectExpr(
        "id DIV 4 AS user_id", "id % 11 AS movie_id", "1d + id % 7 % 5 AS rating"
    )


@pytest.fixture(scope="module")
def model(ratings):
    with mock.patch.object(training, "MAX_BLOCK_RATINGS", 400):
        return fit_factors(ratings, TrainingSettings(n_factors=30, passes=1))


def test_single_user_request_solves_only_that_user(
    spark, empty_data, ratings, model, monkeypatch
):
    original_solve = training.solve_asked_users
    n_blocks = spark.sparkContext.accumulator(0)

    def count_and_solve(blocks, *args):
        n_blocks.add(len(blocks))
        return original_solve(blocks, *args)

    monkeypatch.setattr(training, "solve_asked_users", count_and_solve)
    recommender = Recommender.of(ratings, Inputs(spark, empty_data).catalogue(), model)
    user_factors_df = recommender.narrowed_to(
        spark.range(7, 8).toDF("user_id")
    ).factors.users
    assert collect_sorted_rows(user_factors_df) == collect_sorted_rows(
        model.users.filter("user_id = 7")
    )
    assert n_blocks.value == 1 < model.trainer.n_blocks


@pytest.mark.parametrize(
    "asked", [[], [None, 9_999], [5, 5, None, 9_999, *range(100, 300, 3)]]
)
def test_handles_null_unknown_and_duplicate_user_ids(spark, model, asked):
    users_df = spark.createDataFrame([(user,) for user in asked], "user_id int")
    assert collect_sorted_rows(model.narrowed_to(users_df).users) == [
        row for row in collect_sorted_rows(model.users) if row[0] in asked
    ]


def test_factors_are_preserved_when_requested_users_exceed_block_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 10)
    assert collect_sorted_rows(
        model.narrowed_to(spark.range(700).toDF("user_id")).users
    ) == collect_sorted_rows(model.users)
