"""Helpers for comparing a release against SQL that recomputes it from the log and both feeds."""

from pyspark.sql import DataFrame

from reelsift.models.factors import FactorModel
from reelsift.operators.profiles import profiles_to_preferences
from reelsift.plans import inputs_sql, refresh_sql
from reelsift.sources.store import Snapshot
from tests.support import assert_matches_sql, assert_same_table, connect_duckdb

MERGED_CTES = f"""
    merged_ratings AS (WITH {refresh_sql.MERGED_HISTORY} FROM history),
    history AS (FROM merged_ratings WHERE {inputs_sql.pair_hash_expr(42)} % 10000 >= 2000),
    merged_movies AS (WITH {refresh_sql.MERGED_CATALOGUE} SELECT * EXCLUDE (vector) FROM merged)"""


def build_merged_tables_query(ctes: str, query: str) -> str:
    return (
        f"WITH {MERGED_CTES} FROM (WITH movies AS (FROM merged_movies), {ctes} {query})"
    )


def assert_content_model_matches_refit(release: Snapshot, data_dir: str) -> None:
    preferences_sql = build_merged_tables_query(
        inputs_sql.PREFERENCES_CTE, "FROM preferences"
    )
    assert_matches_sql(
        profiles_to_preferences(release.read("profiles")), preferences_sql, data_dir
    )
    counts_sql = build_merged_tables_query(
        inputs_sql.PREFERENCES_CTE, "SELECT user_id, n_liked FROM profiles"
    )
    assert_matches_sql(
        release.read("profiles").select("user_id", "n_liked"), counts_sql, data_dir
    )
    popularity_sql = "SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM history GROUP BY ALL"
    assert_matches_sql(
        release.read("popularity").drop("rating_total"),
        f"WITH {MERGED_CTES} {popularity_sql}",
        data_dir,
    )


def assert_recommendations_match_release(
    release: Snapshot, recommendations_df: DataFrame, data_dir: str
) -> None:
    model = FactorModel.load(release)
    connection = connect_duckdb(data_dir)
    connection.register("fitted_users", model.users.toArrow())
    connection.register("fitted_movies", model.movies.toArrow())
    ctes = f"""
        askers AS (SELECT user_id, 10 AS n FROM users UNION SELECT user_id, 10 FROM merged_ratings),
        user_factors AS (
            SELECT user_id, coalesce(bias, 0) + '{model.mean}'::DOUBLE - 3.5 AS bias, factors
            FROM askers LEFT JOIN fitted_users USING (user_id)),
        movie_factors AS (FROM fitted_movies), {inputs_sql.ALL_LISTS_CTE}"""
    columns = "user_id, rank, movie_id, title, cf_norm, cb_norm, score AS hybrid_score"
    expected_sql = build_merged_tables_query(
        ctes, f"SELECT {columns} FROM hybrid JOIN catalogue USING (movie_id)"
    )
    assert_same_table(
        recommendations_df.toArrow(), connection.sql(expected_sql).to_arrow_table()
    )
