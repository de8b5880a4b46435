"""DuckDB reference queries for the `candidates` jobs."""

from reelsift.plans.inputs_sql import (
    ALL_HISTORY_CTE,
    CATALOGUE_CTE,
    CLEAN_RATINGS_CTE,
    GENRES_CTE,
    NORMALIZED_SCORE_EXPR,
    cosine_expr,
    profiles,
)

_RANK_EXPR = "row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, movie_id) AS rank"

_LISTS_CTE = f"""
    lists AS (
        SELECT *, {_RANK_EXPR}
        FROM (SELECT model_name, user_id, movie_id, max(score) AS score
              FROM candidate_scores WHERE isfinite(score) GROUP BY ALL)),
    tops AS (SELECT * FROM lists WHERE rank <= 10)"""

_RELEVANT_CTE = f"""{CLEAN_RATINGS_CTE},
    relevant AS (SELECT user_id, movie_id, 1 AS hit FROM clean WHERE rating >= 3.5),
    judges AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id)"""

_BLENDS_CTE = f"""{_LISTS_CTE},
    pools AS (
        SELECT *, {NORMALIZED_SCORE_EXPR} AS norm FROM lists WHERE rank <= 30 AND model_name IN ('collaborative', 'content')
        WINDOW pool AS (PARTITION BY model_name, user_id)),
    mixes AS (SELECT unnest(range(0, 101, 10)) AS cf_percent),
    blends AS (
        SELECT *, round(cf_percent / 100 * cf_norm + (100 - cf_percent) / 100 * cb_norm, 9) AS hybrid_score,
               row_number() OVER (PARTITION BY cf_percent, user_id ORDER BY hybrid_score DESC, movie_id) AS rank
        FROM mixes, (SELECT user_id, movie_id, max(if(model_name = 'collaborative', norm, 0)) AS cf_norm,
                            max(if(model_name = 'content', norm, 0)) AS cb_norm
                     FROM pools GROUP BY ALL)
        QUALIFY rank <= 10)"""

RANKED_CANDIDATES = f"""
    WITH {_LISTS_CTE}, {CATALOGUE_CTE}
    SELECT model_name, user_id, {_RANK_EXPR}, movie_id, title, score FROM tops JOIN catalogue USING (movie_id)"""

UNRATED_CANDIDATES = f"""
    WITH {_LISTS_CTE}, {CATALOGUE_CTE}, {CLEAN_RATINGS_CTE}
    SELECT model_name, user_id, {_RANK_EXPR}, movie_id, score
    FROM lists SEMI JOIN catalogue USING (movie_id) ANTI JOIN clean USING (user_id, movie_id)"""

RESCALED_CANDIDATES = f"""
    WITH {_LISTS_CTE}
    SELECT model_name, user_id, movie_id, score, {NORMALIZED_SCORE_EXPR} AS score_norm
    FROM lists WINDOW pool AS (PARTITION BY model_name, user_id)"""

CANDIDATE_CONTENT_SCORES = f"""
    WITH {ALL_HISTORY_CTE}, {CATALOGUE_CTE}, {profiles()}
    SELECT user_id, movie_id, {cosine_expr("counts", "vector")} AS content_score
    FROM (SELECT DISTINCT user_id, movie_id FROM candidate_scores)
    LEFT JOIN profiles USING (user_id) LEFT JOIN catalogue USING (movie_id)"""

BLENDED_LISTS = f"""
    WITH {_BLENDS_CTE}
    SELECT user_id, rank, movie_id, title, cf_norm, cb_norm, hybrid_score
    FROM blends LEFT JOIN movies USING (movie_id) WHERE cf_percent = 70"""

QUALITY_BY_WEIGHT = f"""
    WITH {_BLENDS_CTE}, {_RELEVANT_CTE},
    per_user AS (
        SELECT cf_percent, user_id, n_relevant, count(hit) AS hits
        FROM blends JOIN judges USING (user_id) LEFT JOIN relevant USING (user_id, movie_id) GROUP BY ALL)
    SELECT cf_percent, count(user_id) AS users_evaluated, coalesce(avg(hits / 10), 0) AS precision_at_k,
           coalesce(avg(hits / n_relevant), 0) AS recall_at_k
    FROM mixes LEFT JOIN per_user USING (cf_percent) GROUP BY cf_percent"""

RELEVANT_HITS = f"""
    WITH {_LISTS_CTE}, {_RELEVANT_CTE}
    SELECT model_name, user_id, movie_id, rank FROM tops JOIN relevant USING (user_id, movie_id)"""

QUALITY_PER_USER = f"""
    WITH {_LISTS_CTE}, {_RELEVANT_CTE}
    SELECT model_name, user_id, coalesce(judges.n_relevant, 0) AS n_relevant, count(hit) AS n_hits,
           count(hit) / 10 AS precision_at_k, coalesce(count(hit) / judges.n_relevant, 0) AS recall_at_k
    FROM tops LEFT JOIN judges USING (user_id) LEFT JOIN relevant USING (user_id, movie_id)
    GROUP BY model_name, user_id, judges.n_relevant"""

QUALITY_BY_LENGTH = f"""
    WITH {_LISTS_CTE}, {_RELEVANT_CTE},
    per_user AS (
        SELECT model_name, k, user_id, n_relevant, count(hit) FILTER (rank <= k) AS hits
        FROM lists JOIN judges USING (user_id) LEFT JOIN relevant USING (user_id, movie_id), range(1, 31) AS lengths(k)
        GROUP BY ALL)
    SELECT model_name, k, count(*) AS users_evaluated, avg(hits / k) AS precision_at_k,
           avg(hits / n_relevant) AS recall_at_k
    FROM per_user GROUP BY model_name, k"""

CATALOGUE_COVERAGE = f"""
    WITH {_LISTS_CTE}, {CATALOGUE_CTE}
    SELECT *, n_recommended / nullif(n_catalogue, 0) AS coverage
    FROM (SELECT model_name, count(DISTINCT user_id) AS n_users, count(DISTINCT catalogue.movie_id) AS n_recommended,
                 (SELECT count(*) FROM catalogue) AS n_catalogue
          FROM tops LEFT JOIN catalogue USING (movie_id) GROUP BY model_name)"""

LIST_DIVERSITY = f"""
    WITH {_LISTS_CTE}, {CATALOGUE_CTE}, {GENRES_CTE},
    known AS (SELECT * FROM tops JOIN catalogue USING (movie_id)),
    sizes AS (
        SELECT model_name, user_id, count(title) AS n_movies
        FROM tops LEFT JOIN catalogue USING (movie_id) GROUP BY ALL),
    spans AS (
        SELECT model_name, user_id, count(DISTINCT genre) AS n_genres
        FROM known JOIN genres ON vector[genre_no] = 1 GROUP BY ALL),
    spreads AS (
        SELECT model_name, user_id, round(1 - avg({cosine_expr("a.vector", "b.vector")}), 9) AS diversity
        FROM known a JOIN known b USING (model_name, user_id) WHERE a.movie_id < b.movie_id GROUP BY ALL)
    SELECT model_name, user_id, n_movies, coalesce(n_genres, 0) AS n_genres, diversity
    FROM sizes LEFT JOIN spans USING (model_name, user_id) LEFT JOIN spreads USING (model_name, user_id)"""

RECOMMENDED_MOVIES = f"""
    WITH {_LISTS_CTE}
    SELECT movie_id, count(DISTINCT user_id) AS n_users, count(DISTINCT model_name) AS n_models, min(rank) AS best_rank
    FROM tops GROUP BY movie_id"""
