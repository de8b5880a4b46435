"""DuckDB reference queries for each streaming job's output after its final micro-batch."""

from reelsift.plans import content_sql, serve_sql
from reelsift.plans.ingest_sql import PARSED_RATINGS_CTE
from reelsift.plans.inputs_sql import (
    CLEAN_RATINGS_CTE,
    ERROR_METRIC_EXPRS,
    estimates_cte,
    latest_rows_sql,
)

CLEAN_RATINGS_FROM_LINES = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT user_id, movie_id, rating, ts FROM ({latest_rows_sql("rating_lines_typed", "line_no")})
    WHERE rating BETWEEN 1 AND 5"""

MOVIE_RATING_STATS = f"""
    WITH {CLEAN_RATINGS_CTE} SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY movie_id"""

DAILY_ERRORS = f"""
    WITH usable AS (
        SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND ts BETWEEN 0 AND 4102444799),
    {estimates_cte("usable")}
    SELECT DATE '1970-01-01' + (ts // 86400)::INTEGER AS rating_day, count(*) AS n_ratings, {ERROR_METRIC_EXPRS}
    FROM estimates GROUP BY ALL"""

GENRE_PREFERENCES = content_sql.GENRE_PREFERENCES
RECOMMENDATION_ANSWERS = serve_sql.RECOMMENDATION_RESPONSES
