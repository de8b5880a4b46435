"""DuckDB reference queries for the `serve` jobs."""

from reelsift.plans import inputs_sql as shared
from reelsift.plans.inputs_sql import ALL_HISTORY_CTE, CATALOGUE_CTE


def _build_requests_cte(kind: str) -> str:
    return f"""
    calls AS (
        SELECT DISTINCT request_id, user_id, movie_id, coalesce(top_n, 10) AS n,
               coalesce(method_name, 'hybrid') AS method_name
        FROM requests WHERE kind = '{kind}')"""


RECOMMENDATION_RESPONSES = f"""
    WITH {ALL_HISTORY_CTE}, {_build_requests_cte("recommend")},
    checked AS (
        SELECT * EXCLUDE (movie_id),
               CASE WHEN user_id IS NULL THEN 'no_user'
                    WHEN method_name NOT IN ('collaborative', 'content', 'hybrid') THEN 'bad_method'
                    WHEN n < 1 THEN 'bad_top_n' ELSE 'ok' END AS status
        FROM calls),
    askers AS (SELECT DISTINCT user_id, n FROM checked WHERE status = 'ok'), {shared.ALL_LISTS_CTE}
    SELECT request_id, rank, status, movie_id, title, score
    FROM checked JOIN lists USING (user_id, method_name, n) JOIN catalogue USING (movie_id)
    UNION ALL SELECT request_id, 0, status, NULL, NULL, NULL FROM checked WHERE status <> 'ok'"""

SIMILARITY_RESPONSES = f"""
    WITH {_build_requests_cte("similar")}, {CATALOGUE_CTE},
    {shared.neighbours_cte("catalogue", "(SELECT max(n) FROM calls)", "movie_id IN (SELECT movie_id FROM calls)")}
    SELECT request_id, rank, other_id, title AS other_title, similarity_score
    FROM calls JOIN neighbours USING (movie_id) JOIN catalogue c ON c.movie_id = other_id WHERE rank <= n"""

PREDICTED_RATINGS = f"""
    WITH {_build_requests_cte("predict")}, {shared.estimates_cte("calls")}
    SELECT request_id, user_id, movie_id, estimate AS predicted_rating, user_known, movie_known FROM estimates"""

EXPLANATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {_build_requests_cte("explain")}, {CATALOGUE_CTE}, {shared.GENRES_CTE}, {shared.profiles()},
    {shared.estimates_cte("calls")}, {shared.explanations_cte("estimates")}
    SELECT request_id, if(error IS NULL, title, NULL) AS title,
           if(error IS NULL, matching_genres, NULL) AS matching_genres,
           if(error IS NULL, explanation, NULL) AS explanation, round_even(estimate, 2) AS predicted_rating, error
    FROM (SELECT *, CASE WHEN n_liked IS NULL THEN 'User profile not found'
                         WHEN title IS NULL THEN 'Movie not found' END AS error
          FROM explained LEFT JOIN profiles USING (user_id) LEFT JOIN catalogue USING (movie_id))"""

REQUESTED_TITLES = """
    SELECT DISTINCT request_id, r.movie_id, title,
           CASE WHEN m.movie_id IS NULL THEN 'unknown' WHEN title IS NULL THEN 'untitled' ELSE 'found' END AS status
    FROM requests r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.movie_id IS NOT NULL"""

# Responses to all four request kinds in a single table, using the stored model.
ALL_RESPONSES = f"""
    WITH entries AS (
        FROM ({RECOMMENDATION_RESPONSES})
        UNION ALL SELECT request_id, rank, 'ok', other_id, other_title, similarity_score FROM ({SIMILARITY_RESPONSES})),
    listed AS (
        SELECT request_id, min(status) AS fault, list(movie_id ORDER BY rank) FILTER (rank > 0) AS ids,
               list(title ORDER BY rank) FILTER (rank > 0) AS names,
               list(score ORDER BY rank) FILTER (rank > 0) AS points
        FROM entries GROUP BY request_id)
    SELECT request_id, kind,
           CASE WHEN kind = 'similar' AND m.title IS NULL THEN 'Movie not found'
                WHEN kind = 'similar' AND top_n < 1 THEN 'bad_top_n' ELSE coalesce(fault, error, 'ok') END AS status,
           coalesce(ids, []) AS movie_ids, coalesce(names, []) AS titles, coalesce(points, []) AS scores,
           coalesce(p.predicted_rating, e.predicted_rating) AS predicted_rating, e.title, matching_genres, explanation
    FROM (SELECT DISTINCT request_id, kind, movie_id, top_n FROM requests) LEFT JOIN movies m USING (movie_id)
    LEFT JOIN listed USING (request_id) LEFT JOIN ({PREDICTED_RATINGS}) p USING (request_id)
    LEFT JOIN ({EXPLANATIONS}) e USING (request_id) WHERE kind IN ('recommend', 'similar', 'predict', 'explain')"""
