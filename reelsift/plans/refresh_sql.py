"""DuckDB reference queries for the `refresh` jobs. Each query does a full recompute."""

from reelsift.plans import inputs_sql as shared
from reelsift.plans.inputs_sql import (
    ALL_HISTORY_CTE,
    CLEAN_RATINGS_CTE,
    ALL_USERS_CTE,
    PREFERENCES_CTE,
    content_lists,
)

MERGED_HISTORY = f"""{CLEAN_RATINGS_CTE},
    latest AS ({shared.latest_rows_sql("rating_updates")}),
    history AS (
        SELECT user_id, movie_id, rating, ts, 'kept' AS origin FROM clean ANTI JOIN latest USING (user_id, movie_id)
        UNION ALL
        SELECT user_id, movie_id, latest.rating, latest.ts, if(clean.seq IS NULL, 'added', 'replaced')
        FROM latest LEFT JOIN clean USING (user_id, movie_id) WHERE latest.rating BETWEEN 1 AND 5)"""

MERGED_CATALOGUE = f"""
    merged AS (
        SELECT *, {shared.GENRE_VECTOR_EXPR} AS vector
        FROM (SELECT *, 'kept' AS origin FROM movies ANTI JOIN movie_updates USING (movie_id)
              UNION ALL BY NAME
              (SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'added') AS origin FROM movie_updates
               QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1))
        WHERE title IS NOT NULL)"""

MERGED_RATINGS = f"WITH {MERGED_HISTORY} SELECT * FROM history"

MERGED_MOVIES = f"""
    WITH {MERGED_CATALOGUE} SELECT movie_id, title, release_date, {shared.GENRE_NAMES_EXPR} AS genres, origin FROM merged"""

MERGED_NEIGHBOURS = f"""
    WITH {MERGED_CATALOGUE}, {shared.neighbours_cte("merged")}
    SELECT movie_id, rank, other_id, similarity_score FROM neighbours WHERE rank <= 10"""

CHANGED_PREFERENCES = f"""
    WITH earlier AS (WITH {ALL_HISTORY_CTE}, {PREFERENCES_CTE} SELECT * FROM preferences),
    later AS (WITH {MERGED_HISTORY}, {PREFERENCES_CTE} SELECT * FROM preferences)
    SELECT user_id, genre, coalesce(earlier.preference, 0) AS old_preference,
           coalesce(later.preference, 0) AS new_preference
    FROM earlier FULL JOIN later USING (user_id, genre)
    WHERE coalesce(earlier.liked_count * later.n_liked <> later.liked_count * earlier.n_liked, true)"""

CHANGED_RECOMMENDATIONS = f"""
    WITH earlier AS (WITH {ALL_HISTORY_CTE}, {ALL_USERS_CTE}, {content_lists()} SELECT * FROM content),
    later AS (WITH {MERGED_HISTORY}, {ALL_USERS_CTE}, {content_lists()} SELECT * FROM content)
    SELECT user_id, rank, earlier.movie_id AS old_movie_id, later.movie_id AS new_movie_id
    FROM earlier FULL JOIN later USING (user_id, rank) WHERE earlier.movie_id IS DISTINCT FROM later.movie_id"""
