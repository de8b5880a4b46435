"""Tests for predictions from factor tables that are too large to broadcast."""

import pytest

from reelsift.models.factors import FactorModel
from reelsift.operators import joins
from tests.support import collect_sorted_rows


def side(spark, entity_type: str, n_ids: int):
    factors_expr = "array(float(id % 5 / 4), float(id % 3 / 2)) AS factors"
    return spark.range(n_ids).selectExpr(
        f"id AS {entity_type}_id", "id % 4 / 8 AS bias", factors_expr
    )


@pytest.mark.parametrize("common_bytes", [0, 300, 1 << 20])
def test_user_factors_are_not_shuffled_with_each_pair(
    spark, monkeypatch, request, common_bytes
):
    model = FactorModel(2.0, 2, side(spark, "user", 20), side(spark, "movie", 10))
    pairs_df = spark.range(400).selectExpr(
        "nullif(id % 23, 7) AS user_id", "nullif(id % 12, 3) AS movie_id"
    )
    expected = collect_sorted_rows(model.predict(pairs_df))

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(joins, "MAX_COMMON_BYTES", common_bytes)
    predictions_df = model.predict(pairs_df)
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange hashpartitioning(")[1].startswith("user_id")
    assert collect_sorted_rows(predictions_df) == expected
