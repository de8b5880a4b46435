"""DuckDB reference queries for the exact (non-approximate) `recommend` jobs."""

from reelsift.models.reasons import EXPLANATION_TEMPLATES
from reelsift.plans import inputs_sql as shared
from reelsift.plans.inputs_sql import (
    ALL_HISTORY_CTE,
    CATALOGUE_CTE,
    ALL_USERS_CTE,
    profiles,
)

COLLABORATIVE_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {CATALOGUE_CTE}, {shared.UNRATED_CTE}, {shared.COLLABORATIVE_LISTS_CTE}
    SELECT user_id, rank, movie_id, title, score AS predicted_rating
    FROM collaborative JOIN catalogue USING (movie_id)"""

CONTENT_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {shared.content_lists()}
    SELECT user_id, rank, movie_id, title, score AS content_score, source
    FROM content JOIN catalogue USING (movie_id)"""

HYBRID_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {shared.ALL_LISTS_CTE}
    SELECT user_id, rank, movie_id, title, cf_norm, cb_norm, score AS hybrid_score
    FROM hybrid JOIN catalogue USING (movie_id)"""

POPULAR_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {CATALOGUE_CTE}, {profiles()}, {shared.POPULAR_CTE}
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rank, movie_id, title, rating_count,
           score AS content_score
    FROM (SELECT user_id FROM users EXCEPT SELECT user_id FROM profiles), popular JOIN catalogue USING (movie_id)
    WHERE place <= 10"""

RECOMMENDATIONS_INCLUDING_RATED = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {CATALOGUE_CTE}, {profiles()},
    choices AS (SELECT user_id, movie_id FROM askers, catalogue), {shared.COLLABORATIVE_LISTS_CTE}, {shared.CONTENT_LISTS_CTE}
    SELECT user_id, method_name, rank, movie_id, score, rating IS NOT NULL AS already_rated
    FROM (SELECT 'collaborative' AS method_name, * FROM collaborative
          UNION ALL BY NAME SELECT 'content' AS method_name, * FROM content)
    LEFT JOIN clean USING (user_id, movie_id)"""

NEW_MOVIE_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {CATALOGUE_CTE}, {profiles()},
    announced AS (
        SELECT movie_id, title, {shared.GENRE_VECTOR_EXPR} AS vector FROM movie_updates ANTI JOIN movies USING (movie_id)
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1 AND title IS NOT NULL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY content_score DESC, movie_id) AS rank
        FROM (SELECT user_id, movie_id, round({shared.cosine_expr("counts", "vector")}, 9) AS content_score
              FROM (SELECT * FROM profiles SEMI JOIN users USING (user_id)), announced)
        ANTI JOIN clean USING (user_id, movie_id) QUALIFY rank <= 10)
    SELECT user_id, rank, movie_id, title, content_score FROM ranked JOIN announced USING (movie_id)"""

EXPLAINED_CONTENT_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {shared.content_lists()}, {shared.GENRES_CTE}, {shared.explanations_cte("content")}
    SELECT user_id, rank, movie_id, matching_genres, explanation FROM explained WHERE source = 'profile'"""

EXPLAINED_HYBRID_RECOMMENDATIONS = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE},
    blended AS (
        WITH {shared.ALL_LISTS_CTE}
        SELECT user_id, rank, movie_id, title, cf_norm, cb_norm, score AS hybrid_score,
               CASE WHEN model = 'cf' AND round(0.7::DOUBLE * cf_norm - 0.3::DOUBLE * cb_norm, 9) >= 0
                    THEN 'collaborative' WHEN n_liked IS NULL THEN 'popular' ELSE 'genre' END AS reason
        FROM hybrid JOIN catalogue USING (movie_id) LEFT JOIN profiles USING (user_id)
        LEFT JOIN (FROM pools WHERE model = 'cf') USING (user_id, movie_id)),
    {CATALOGUE_CTE}, {profiles()}, {shared.GENRES_CTE}, {shared.estimates_cte("blended")}, {shared.explanations_cte("estimates")}
    SELECT user_id, rank, movie_id, title, cf_norm, cb_norm, hybrid_score, round_even(estimate, 2) AS predicted_rating,
           reason, matching_genres,
           if(reason = 'genre' AND matching_genres <> '', explanation, (MAP {EXPLANATION_TEMPLATES})[reason]) AS explanation
    FROM explained"""

MOVIE_AUDIENCES = f"""
    WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {CATALOGUE_CTE}, {shared.UNRATED_CTE},
    scored AS (
        SELECT user_id, movie_id, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                   + coalesce(list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[]), 0) AS score
        FROM choices LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, user_id) AS rank, user_id,
           least(greatest(score, 1), 5) AS predicted_rating,
           count(*) FILTER (round(score, 9) >= 3.5) OVER (PARTITION BY movie_id) AS audience_size
    FROM scored QUALIFY rank <= 100"""
