"""Tests that grid models trained in shared passes match independently trained models."""

from dataclasses import replace

import pytest

from reelsift.models import training
from reelsift.models.grids import fit_grid, group_into_cohorts
from reelsift.models.training import BIASES_ONLY, TrainingSettings, fit_factors
from reelsift.operators import least_squares
from reelsift.plans.inputs import Inputs
from reelsift.session import map_concurrently
from tests.support import assert_same_table

FAST_SETTINGS = TrainingSettings(n_factors=8, passes=2)
GRID = [
    replace(FAST_SETTINGS, n_factors=3, regularisation=0.5, seed=7),
    FAST_SETTINGS,
    replace(FAST_SETTINGS, n_factors=0),
    BIASES_ONLY,
    FAST_SETTINGS,
]


@pytest.fixture(scope="module")
def ratings(spark, odd_data):
    return Inputs(spark, odd_data).stored_ratings()


@pytest.fixture(scope="module")
def separate(spark, ratings):
    return map_concurrently(
        spark,
        lambda settings: fit_factors(ratings, settings).parameters().toArrow(),
        GRID,
    )


def assert_same_models(models, expected):
    for model, parameters in zip(models, expected, strict=True):
        assert_same_table(model.parameters().toArrow(), parameters, tolerance=1e-3)


def test_grid_with_mixed_settings_matches_independent_fits(ratings, separate):
    assert_same_models(fit_grid(ratings, GRID), separate)


@pytest.mark.usefixtures("as_if_large")
def test_grid_matches_independent_fits_with_skewed_users_and_many_blocks(
    ratings, separate, monkeypatch
):
    monkeypatch.setattr(training, "MAX_BLOCK_RATINGS", 50)
    monkeypatch.setattr(training, "MAX_TASKS", 4)
    monkeypatch.setattr(least_squares, "MAX_FAN_IN", 2)
    assert_same_models(fit_grid(ratings, GRID[:2]), separate[:2])


def test_cohorts_have_equal_passes_and_bounded_width():
    grid_params = [(10, 20), (100, 20), (500, 20), (10, 5), (101, 20), (102, 20)]
    cohorts = group_into_cohorts([TrainingSettings(*params) for params in grid_params])
    cohort_params = [
        [(settings.n_factors, settings.passes) for settings in cohort]
        for cohort in cohorts
    ]
    assert cohort_params == [
        [(500, 20)],
        [(102, 20), (101, 20), (10, 20)],
        [(100, 20)],
        [(10, 5)],
    ]
    assert group_into_cohorts([]) == []
