"""DuckDB reference queries for the `studies` jobs."""

from reelsift.defaults import METHODS
from reelsift.models.experiments import Experiment
from reelsift.plans import inputs_sql as shared
from reelsift.plans.baseline_sql import BIASES_CTE
from reelsift.plans.ingest_sql import (
    PARSED_MOVIES_CTE,
    PARSED_RATINGS_CTE,
    PARSED_USERS_CTE,
)
from reelsift.plans.studies import STANDARD_EXPERIMENTS


def build_experiment_results_sql(run_no: int, experiment: Experiment) -> str:
    """Build the query for one experiment with the bias-only model, returning one metrics row per method."""
    test_filter = f"{shared.pair_hash_expr(experiment.split_seed)} % 10000 < {round(10000 * experiment.test_share)}"
    content_filter = (
        "true"
        if experiment.content_since is None
        else f"ts >= {experiment.content_since}"
    )
    metrics_sql = " UNION ALL ".join(f"""
        SELECT {run_no}::BIGINT AS run_no, '{method}' AS method_name, (SELECT count(*) FROM test) AS n_test,
               count(*) AS users_evaluated, coalesce(avg(coalesce(hits, 0) / n), 0) AS precision_at_k,
               coalesce(avg(coalesce(hits, 0) / n_relevant), 0) AS recall_at_k,
               (SELECT count(DISTINCT movie_id) FROM {method}) / (SELECT nullif(count(*), 0) FROM catalogue) AS coverage
        FROM askers LEFT JOIN (
            SELECT user_id, count(*) AS hits FROM {method} JOIN relevant USING (user_id, movie_id) GROUP BY ALL
        ) USING (user_id)""" for method in METHODS)
    return f"""(
    WITH {PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE}, {PARSED_USERS_CTE},
    clean AS (FROM ({shared.latest_rows_sql("rating_lines_typed", "position")}) WHERE rating BETWEEN 1 AND 5),
    movies AS (
        FROM movie_lines_typed WHERE movie_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY position DESC) = 1), {shared.CATALOGUE_CTE},
    train AS (FROM clean WHERE NOT {test_filter}), test AS (FROM clean WHERE {test_filter}),
    relevant AS (FROM test WHERE rating >= {experiment.relevance}),
    askers AS (
        SELECT user_id, {experiment.k} AS n, count(*) AS n_relevant
        FROM relevant SEMI JOIN user_lines_typed USING (user_id) GROUP BY user_id),
    collaborative_order AS (
        WITH history AS (FROM train), {BIASES_CTE}, {shared.UNRATED_CTE}
        SELECT user_id, movie_id,
               round(least(greatest(mean + coalesce(u.bias, 0) + coalesce(m.bias, 0), 1), 5), 9) AS score,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
        FROM choices LEFT JOIN user_biases u USING (user_id) LEFT JOIN movie_biases m USING (movie_id),
             (SELECT coalesce(avg(rating), 3) AS mean FROM history)
        QUALIFY place <= greatest({experiment.k}, 100)),
    content_order AS (
        WITH history AS (FROM train WHERE {content_filter}), {shared.profiles(experiment.like_threshold)}, {shared.UNRATED_CTE},
        {shared.CONTENT_LISTS_CTE} FROM content_order),
    collaborative AS (FROM collaborative_order WHERE place <= {experiment.k}),
    content AS (FROM content_order WHERE place <= {experiment.k}), {shared.hybrid_lists_cte(experiment.cf_weight, experiment.cb_weight)}
    {metrics_sql})"""


EXPERIMENT_RESULTS = " UNION ALL ".join(
    build_experiment_results_sql(*run)
    for run in enumerate(STANDARD_EXPERIMENTS, start=1)
)

# Each request is treated as a separate user, with the rating history as of the request time.
REPLAYED_REQUESTS = f"""
    WITH {shared.CLEAN_RATINGS_CTE},
    calls AS (
        SELECT DISTINCT request_id, user_id, requested_at, coalesce(top_n, 10) AS n,
               coalesce(method_name, 'hybrid') AS method
        FROM requests WHERE kind = 'recommend' AND user_id IS NOT NULL AND n >= 1 AND method IN {METHODS}),
    deciding AS (
        SELECT request_id, movie_id, rating, ts::HUGEINT * 1000000 < epoch_us(requested_at) AS is_earlier
        FROM calls JOIN rating_updates USING (user_id) WHERE movie_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, movie_id, is_earlier ORDER BY seq DESC) = 1),
    earlier AS (SELECT request_id, movie_id, rating FROM deciding WHERE is_earlier),
    history AS (
        SELECT request_id AS user_id, movie_id, rating
        FROM calls JOIN clean USING (user_id) ANTI JOIN earlier USING (request_id, movie_id)
        UNION ALL FROM earlier WHERE rating BETWEEN 1 AND 5),
    call_factors AS (SELECT request_id AS user_id, bias, factors FROM calls JOIN user_factors USING (user_id)),
    answers AS (
        WITH user_factors AS (FROM call_factors), askers AS (SELECT request_id AS user_id, n FROM calls),
        {shared.all_lists_cte(popular_in="clean")}
        SELECT user_id AS request_id, method_name AS method, list(movie_id ORDER BY rank) AS listed
        FROM lists GROUP BY ALL),
    relevant AS (
        SELECT request_id, list(movie_id) AS liked
        FROM deciding WHERE NOT is_earlier AND rating BETWEEN 3.5 AND 5 GROUP BY ALL)
    SELECT request_id, method AS method_name, n::BIGINT AS top_n, coalesce(listed, []) AS movie_ids,
           coalesce(len(liked), 0) AS n_relevant, coalesce(len(list_intersect(listed, liked)), 0) AS n_hits
    FROM calls LEFT JOIN answers USING (request_id, method) LEFT JOIN relevant USING (request_id)"""
