"""DuckDB reference queries for the `prepare` jobs."""

from reelsift.plans.inputs_sql import (
    CLEAN_RATINGS_CTE,
    TRAINING_HISTORY_CTE,
    latest_rows_sql,
)

CLEAN_RATINGS = (
    f"WITH {CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating, ts, seq FROM clean"
)

NEWEST_RATINGS = """
    SELECT user_id, movie_id, rating, ts, seq, max(seq) OVER (PARTITION BY user_id, movie_id) > seq AS overtaken
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1
        AND rating BETWEEN 1 AND 5"""

RATING_PROBLEMS = """
    SELECT *, problem IN ('missing_id', 'superseded', 'missing_rating', 'out_of_range') AS dropped
    FROM (SELECT seq, r.user_id, r.movie_id,
                 CASE WHEN r.user_id IS NULL OR r.movie_id IS NULL THEN 'missing_id'
                      WHEN seq < max(seq) OVER (PARTITION BY r.user_id, r.movie_id) THEN 'superseded'
                      WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
                      WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
                      WHEN m.movie_id IS NULL THEN 'unknown_movie'
                      WHEN m.title IS NULL THEN 'untitled_movie'
                      WHEN u.user_id IS NULL THEN 'unknown_user' END AS problem
          FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id LEFT JOIN users u ON u.user_id = r.user_id)
    WHERE problem IS NOT NULL"""

CLEANING_COUNTS = f"""
    WITH {CLEAN_RATINGS_CTE}, pairs AS ({latest_rows_sql("ratings")})
    SELECT 'ratings' AS dataset, count(*) AS n_in, count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_missing,
           n_in - n_missing - (SELECT count(*) FROM pairs) AS n_superseded,
           (SELECT count(*) FROM pairs) - (SELECT count(*) FROM clean) AS n_invalid,
           (SELECT count(*) FROM clean) AS n_out
    FROM ratings
    UNION ALL SELECT 'movies', count(*), count(*) - count(title), 0, 0, count(title) FROM movies
    UNION ALL SELECT 'users', count(*), 0, 0, 0, count(*) FROM users"""

SAMPLED_TEST_USERS = f"""
    WITH {TRAINING_HISTORY_CTE}
    SELECT row_number() OVER (ORDER BY md5('44:' || user_id)) AS draw_no, user_id, count(*) AS n_test
    FROM test GROUP BY user_id QUALIFY draw_no <= 100"""

TRAINING_TRIPLES = f"""
    WITH {CLEAN_RATINGS_CTE},
    user_numbers AS (
        SELECT user_id, row_number() OVER (ORDER BY min(seq)) - 1 AS user_index FROM clean GROUP BY user_id),
    movie_numbers AS (
        SELECT movie_id, row_number() OVER (ORDER BY min(seq)) - 1 AS movie_index FROM clean GROUP BY movie_id)
    SELECT user_id, movie_id, user_index, movie_index, rating
    FROM clean JOIN user_numbers USING (user_id) JOIN movie_numbers USING (movie_id)"""

LIKED_MOVIES = f"""
    WITH {CLEAN_RATINGS_CTE}
    SELECT user_id, count(*) AS n_liked, list(movie_id ORDER BY movie_id) AS movie_ids
    FROM clean WHERE rating >= 3.5 GROUP BY user_id"""

SPARSE_MATRIX = """
    SELECT user_id, count(*) AS n_cells, list(movie_id ORDER BY movie_id) AS movie_ids,
           list(cell ORDER BY movie_id) AS cell_values
    FROM (SELECT user_id, movie_id, avg(rating) AS cell FROM ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL)
    GROUP BY user_id"""
