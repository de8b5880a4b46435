"""Fit a hyperparameter grid of factor models on the same ratings, using shared passes over the data.

A shared pass sends each block of ratings to Python once for all its models, and aggregates their terms in
one shuffle keyed by model and movie. A grid therefore needs the same number of stages as a single model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelsift.models.factors import FactorModel
from reelsift.models.training import TrainingSettings, fit_factors, trainer_for

# Limit on the combined factor width of a pass, since each task holds the terms of all its models in memory.
MAX_SHARED_WIDTH = 256


def fit_grid(ratings: DataFrame, grid: Sequence[TrainingSettings]) -> list[FactorModel]:
    """Fit one model per `grid` entry, equivalent to calling `fit_factors` on the cleaned, materialised `ratings`.

    Settings may differ in any field. Duplicate settings are fitted only once.
    """
    unique_settings = list(dict.fromkeys(grid))
    models = {
        settings: fit_factors(ratings, settings)
        for settings in unique_settings
        if not settings.passes
    }
    if cohorts := group_into_cohorts(
        [settings for settings in unique_settings if settings.passes]
    ):
        with trainer_for(ratings) as trainer:
            for cohort in cohorts:
                models.update(zip(cohort, trainer.fit_together(cohort)))
    return [models[settings] for settings in grid]


def group_into_cohorts(
    grid: Sequence[TrainingSettings],
) -> list[list[TrainingSettings]]:
    """Bin-pack settings, widest first, into cohorts with equal `passes`. Any wider than `MAX_SHARED_WIDTH` runs alone."""
    cohorts = []
    for settings in sorted(grid, key=lambda settings: -settings.n_factors):
        for cohort in cohorts:
            total_width = sum(member.form.width for member in (*cohort, settings))
            if cohort[0].passes == settings.passes and total_width <= MAX_SHARED_WIDTH:
                cohort.append(settings)
                break
        else:
            cohorts.append([settings])
    return cohorts
