"""DuckDB reference queries for the `describe` jobs that have exact results."""

from reelsift.plans.inputs_sql import CLEAN_RATINGS_CTE

DATASET_STATISTICS = f"""
    WITH {CLEAN_RATINGS_CTE}
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
           avg(rating) AS avg_rating, stddev_samp(rating) AS rating_std,
           1 - n_ratings / nullif(n_users * n_movies, 0) AS sparsity,
           n_ratings / nullif(n_users, 0) AS ratings_per_user, n_ratings / nullif(n_movies, 0) AS ratings_per_movie
    FROM clean"""

ACTIVITY_COUNTS = f"""
    WITH {CLEAN_RATINGS_CTE}
    SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM clean GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*) FROM clean GROUP BY movie_id"""

MOVIE_POPULARITY = f"""
    WITH {CLEAN_RATINGS_CTE}
    SELECT movie_id, title, count(*) AS rating_count, avg(rating) AS avg_rating,
           row_number() OVER (ORDER BY count(*) DESC, round(avg(rating), 9) DESC, movie_id) AS rank
    FROM clean LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""
