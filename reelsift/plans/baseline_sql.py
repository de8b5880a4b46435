"""DuckDB reference queries for the `baseline` jobs that have a closed-form solution."""

from reelsift.plans.inputs_sql import (
    ALL_HISTORY_CTE,
    CLEAN_RATINGS_CTE,
    ERROR_METRIC_EXPRS,
    TRAINING_HISTORY_CTE,
    pair_hash_expr,
)

BIASES_CTE = """
    centred AS (SELECT *, avg(rating) OVER () AS mean FROM history),
    movie_biases AS (
        SELECT movie_id, count(*) AS n_ratings, sum(rating - mean) / (count(*) + 10) AS bias
        FROM centred GROUP BY movie_id),
    user_biases AS (
        SELECT user_id, count(*) AS n_ratings, sum(rating - mean - m.bias) / (count(*) + 10) AS bias
        FROM centred JOIN movie_biases m USING (movie_id) GROUP BY user_id)"""

# Predictions for `test` from the bias model fitted on `history`.
BIAS_ESTIMATES_CTE = f"""{BIASES_CTE},
    estimates AS (
        SELECT rating, u.bias IS NOT NULL AS user_known, m.bias IS NOT NULL AS movie_known,
               if(mean IS NULL, NULL,
                  least(greatest(mean + coalesce(u.bias, 0) + coalesce(m.bias, 0), 1), 5)) AS estimate
        FROM test LEFT JOIN user_biases u USING (user_id) LEFT JOIN movie_biases m USING (movie_id),
             (SELECT avg(rating) AS mean FROM history))"""

DAMPED_BIASES = f"""
    WITH {ALL_HISTORY_CTE}, {BIASES_CTE}
    SELECT side, id, n_ratings, (SELECT avg(rating) FROM history) AS global_mean, bias
    FROM (SELECT 'user' AS side, user_id AS id, n_ratings, bias FROM user_biases
          UNION ALL SELECT 'movie', movie_id, n_ratings, bias FROM movie_biases)"""

ERRORS_BY_COLD_START = f"""
    WITH {TRAINING_HISTORY_CTE}, {BIAS_ESTIMATES_CTE}
    SELECT user_known, movie_known, count(*) AS n_test, {ERROR_METRIC_EXPRS} FROM estimates GROUP BY ALL"""

ERRORS_BY_FOLD = " UNION ALL ".join(f"""(
    WITH {CLEAN_RATINGS_CTE},
    history AS (SELECT * FROM clean WHERE {pair_hash_expr(43)} % 5 <> {fold}),
    test AS (SELECT * FROM clean WHERE {pair_hash_expr(43)} % 5 = {fold}), {BIAS_ESTIMATES_CTE}
    SELECT {fold}::BIGINT AS fold, (SELECT count(*) FROM history) AS n_train, count(*) AS n_test, {ERROR_METRIC_EXPRS}
    FROM estimates)""" for fold in range(5))
