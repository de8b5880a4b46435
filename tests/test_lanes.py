"""Tests that shuffle size per training pass depends on core count and catalogue size, not on rating count."""

from unittest import mock

import pytest

from reelsift.models import training
from reelsift.models.training import TrainingSettings, fit_factors, trainer_for
from tests.support import assert_same_table

SINGLE_PASS_SETTINGS = TrainingSettings(n_factors=6, passes=1)


def make_ratings_df(
    spark, n_ratings: int, movie: str = "if(id < 8, 100 + id % 4, id % 4)"
):
    """Generate four ratings per user. By default, two users rate four rare movies and the rest four popular ones."""
    return spark.range(n_ratings).selectExpr(
        "id DIV 4 AS user_id", f"{movie} AS movie_id", "1d + id % 7 % 5 AS rating"
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(training, "MIN_BLOCK_RATINGS", 100)
    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 400)


@pytest.mark.usefixtures("small_blocks")
def test_shuffle_size_per_pass_does_not_grow_with_rating_count(spark):
    def measure_shuffle_bytes(n_ratings: int) -> int:
        with mock.patch.object(
            training, "solve_by_id", wraps=training.solve_by_id
        ) as solve_spy:
            fit_factors(make_ratings_df(spark, n_ratings), SINGLE_PASS_SETTINGS)
        return solve_spy.call_args.args[0].selectExpr("sum(length(numbers))").first()[0]

    assert measure_shuffle_bytes(10_000) == measure_shuffle_bytes(1_000)


def test_multi_block_lanes_match_single_block_model(spark, request):
    ratings_df = make_ratings_df(spark, 4_000)
    expected = fit_factors(ratings_df, SINGLE_PASS_SETTINGS).parameters().toArrow()
    request.getfixturevalue("small_blocks")
    assert_same_table(
        fit_factors(ratings_df, SINGLE_PASS_SETTINGS).parameters().toArrow(),
        expected,
        tolerance=1e-4,
    )


@pytest.mark.usefixtures("small_blocks")
def test_uses_one_block_per_lane_when_movie_ids_are_unique(spark):
    with trainer_for(make_ratings_df(spark, 3_600, movie="id")) as trainer:
        assert trainer.n_lanes == trainer.n_blocks == 9
