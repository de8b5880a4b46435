"""Tests that the number of ranking tasks scales with the size of the factor table."""

from dataclasses import replace

from reelsift.operators import sizing
from reelsift.plans.inputs import Inputs
from reelsift.sources.workspace import materialize
from tests.support import collect_sorted_rows


def test_ranking_partition_count_scales_with_factor_table_size(
    spark, odd_data, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    factors_expr = (
        "transform(sequence(1, 16), i -> float(hash(id, i) / 1e10)) AS factors"
    )
    user_factors_df = materialize(
        spark.range(2_000).selectExpr("id AS user_id", "0d AS bias", factors_expr)
    )
    base_recommender = Inputs(spark, odd_data).recommender()
    user_ids_df = materialize(user_factors_df.select("user_id"))
    recommender = replace(
        base_recommender,
        factors=replace(base_recommender.factors, users=user_factors_df),
    )
    expected = collect_sorted_rows(recommender.lists(user_ids_df, ["collaborative"], 3))

    monkeypatch.setattr(
        sizing, "_MAX_BYTES_PER_TASK", sizing.estimate_size_bytes(user_factors_df) // 7
    )
    recommendations_df = recommender.lists(user_ids_df, ["collaborative"], 3)
    assert recommendations_df.rdd.getNumPartitions() == 7
    assert collect_sorted_rows(recommendations_df) == expected
