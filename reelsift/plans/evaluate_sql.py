"""DuckDB reference queries for the `evaluate` jobs that have exact results."""

from reelsift.plans.inputs_sql import (
    ALL_LISTS_CTE,
    CLEAN_RATINGS_CTE,
    ERROR_METRIC_EXPRS,
    TRAINING_HISTORY_CTE,
    content_lists,
    estimates_cte,
)

_RELEVANT_CTE = f"""{TRAINING_HISTORY_CTE},
    relevant AS (SELECT user_id, movie_id FROM test WHERE rating >= 3.5),
    judges AS (SELECT user_id, 10 AS n, count(*) AS n_relevant FROM relevant GROUP BY user_id)"""

_PRECISION_RECALL_EXPRS = """coalesce(avg(coalesce(hits, 0) / 10), 0) AS precision_at_k,
    coalesce(avg(coalesce(hits, 0) / n_relevant), 0) AS recall_at_k"""


def _hits_per_user_sql(lists_table: str) -> str:
    hits_query = f"SELECT user_id, count(*) AS hits FROM {lists_table} JOIN relevant USING (user_id, movie_id) GROUP BY user_id"
    return f"askers LEFT JOIN ({hits_query}) USING (user_id)"


PREDICTION_ERRORS = f"WITH {CLEAN_RATINGS_CTE}, {estimates_cte('clean')} SELECT count(*) AS n_ratings, {ERROR_METRIC_EXPRS} FROM estimates"

ERRORS_BY_USER_GROUP = f"""
    WITH {CLEAN_RATINGS_CTE}, {estimates_cte("clean")}
    SELECT attribute, coalesce(value, 'unknown') AS group_name, count(DISTINCT user_id) AS n_users,
           count(*) AS n_ratings, {ERROR_METRIC_EXPRS}
    FROM (SELECT *, unnest(['gender', 'occupation', 'age']) AS attribute,
                 unnest([gender, occupation, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS value
          FROM estimates LEFT JOIN users USING (user_id))
    GROUP BY ALL"""

SAMPLED_LIST_QUALITY = f"""
    WITH {_RELEVANT_CTE},
    drawn AS (SELECT user_id FROM test GROUP BY user_id ORDER BY md5('44:' || user_id) LIMIT 100),
    askers AS (SELECT * FROM judges SEMI JOIN drawn USING (user_id)), {content_lists()}
    SELECT (SELECT count(*) FROM drawn) AS users_sampled, count(*) AS users_evaluated, {_PRECISION_RECALL_EXPRS}
    FROM {_hits_per_user_sql("content")}"""

QUALITY_BY_METHOD = (
    f"WITH {_RELEVANT_CTE}, askers AS (SELECT * FROM judges), {ALL_LISTS_CTE}"
    + " UNION ALL ".join(
        f"""
    SELECT '{method}' AS method_name, count(*) AS users_evaluated, {_PRECISION_RECALL_EXPRS},
           (SELECT count(DISTINCT movie_id) FROM {method}) / (SELECT nullif(count(*), 0) FROM catalogue) AS coverage
    FROM {_hits_per_user_sql(method)}"""
        for method in ("collaborative", "content", "hybrid")
    )
)

QUALITY_BY_THRESHOLD = " UNION ALL ".join(
    f"""(
    WITH {_RELEVANT_CTE}, askers AS (SELECT * FROM judges), {content_lists(threshold)}
    SELECT {threshold}::DOUBLE AS threshold, count(*) AS users_evaluated,
           count(*) - count(n_liked) AS n_fallback, {_PRECISION_RECALL_EXPRS}
    FROM {_hits_per_user_sql("content")} LEFT JOIN profiles USING (user_id))"""
    for threshold in (3.0, 3.5, 4.0, 4.5)
)
