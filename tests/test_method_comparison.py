"""Method comparison should shuffle only the evaluated users' factors and recommendations that could be hits."""

from unittest import mock

from pyspark.sql.functions import col, count_distinct, lit
from reelsift.operators import metrics
from tests.datasets import write_tables
from tests.support import assert_same_table


def test_prefiltered_misses_are_counted_without_lookup(spark):
    relevant_df = spark.range(1_500).selectExpr(
        "id DIV 3 AS user_id", "int(id * 7 % 50) AS movie_id"
    )
    ranked_df = spark.range(4_990).selectExpr(
        "id DIV 10 AS user_id", "id % 10 + 1 AS rank", "id % 47 AS movie_id"
    )
    with_duplicates_df = ranked_df.withColumn("movie_id", col("movie_id") % 8)
    empty_list_df = spark.sql(
        "SELECT 499L AS user_id, bigint(NULL) AS rank, bigint(NULL) AS movie_id"
    )
    recommendations_df = (
        ranked_df.union(empty_list_df)
        .withColumn("name", lit("a"))
        .union(with_duplicates_df.withColumn("name", lit("b")))
    )
    entries_df = recommendations_df.join(
        metrics.summarize_relevant_per_user(relevant_df), "user_id"
    )
    expected = metrics.mean_precision_recall(
        entries_df, relevant_df, 10, ["name"], n_listed=count_distinct("movie_id")
    ).toArrow()
    assert min(expected["precision_at_k"].to_pylist()) > 0

    with mock.patch.object(
        metrics, "mark_hits", wraps=metrics.mark_hits
    ) as mark_hits_spy:
        assert_same_table(
            metrics.precision_recall_with_coverage(
                entries_df, relevant_df, 10, ["name"]
            ).toArrow(),
            expected,
        )
    assert mark_hits_spy.call_args.args[0].count() < entries_df.count() / 5
