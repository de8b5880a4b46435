"""DuckDB reference queries for the `content` jobs."""

from reelsift.plans.inputs_sql import (
    ALL_HISTORY_CTE,
    CATALOGUE_CTE,
    GENRES_CTE,
    PREFERENCES_CTE,
    cosine_expr,
    neighbours_cte,
)

GENRE_FEATURES = f"""
    WITH {CATALOGUE_CTE}, {GENRES_CTE}
    SELECT movie_id, genre, genre_no, 1 / sqrt(list_sum(vector)) AS unit_weight
    FROM catalogue JOIN genres ON vector[genre_no] = 1"""

GENRE_PREFERENCES = (
    f"WITH {ALL_HISTORY_CTE}, {PREFERENCES_CTE} SELECT * FROM preferences"
)

SIMILARITY_EDGES = f"""
    WITH {CATALOGUE_CTE}
    SELECT a.movie_id, b.movie_id AS other_id, list_dot_product(a.vector, b.vector)::BIGINT AS n_shared,
           {cosine_expr("a.vector", "b.vector")} AS similarity_score
    FROM catalogue a JOIN catalogue b ON a.movie_id < b.movie_id WHERE n_shared > 0"""

SIMILAR_MOVIES = f"""
    WITH {CATALOGUE_CTE}, {neighbours_cte("catalogue")}
    SELECT n.movie_id, rank, other_id, title AS other_title, similarity_score
    FROM neighbours n JOIN catalogue c ON c.movie_id = other_id WHERE rank <= 10"""
