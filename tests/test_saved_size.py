"""Tests that a factor model is saved losslessly in less space than its raw floats."""

from reelsift.models.training import TrainingSettings, fit_factors
from reelsift.operators.sizing import estimate_size_bytes
from reelsift.sources.store import create_temp_snapshot
from tests.support import collect_sorted_rows


def test_saved_factors_are_lossless_and_smaller_than_float32(spark):
    columns = [
        "id DIV 4 AS user_id",
        "pmod(hash(id), 50) * 4 + id % 4 AS movie_id",
        "1d + id % 7 % 5 AS rating",
    ]
    model = fit_factors(
        spark.range(8_000).selectExpr(*columns), TrainingSettings(passes=1)
    )
    saved_model = model.save(create_temp_snapshot(spark))
    assert collect_sorted_rows(saved_model.users) == collect_sorted_rows(model.users)
    assert estimate_size_bytes(saved_model.users) < 3.5 * 100 * 2_000
