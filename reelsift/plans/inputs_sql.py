"""DuckDB common table expressions (CTEs) shared by the jobs' reference queries.

They compute expected results by brute force, scoring every user against every movie, and are
intended for validating the jobs on small datasets.
"""

from reelsift.functions.genres import FLAG_COLUMNS, GENRES

GENRE_NAMES_EXPR = (
    "concat_ws('|', "
    + ", ".join(f"if({f} = 1, '{g}', NULL)" for g, f in zip(GENRES, FLAG_COLUMNS))
    + ")"
)
GENRE_VECTOR_EXPR = (
    "[" + ", ".join(f"if({flag} = 1, 1, 0)" for flag in FLAG_COLUMNS) + "]::DOUBLE[]"
)


def cosine_expr(left: str, right: str) -> str:
    squared_norms = (
        f"list_dot_product({left}, {left}) * list_dot_product({right}, {right})"
    )
    return f"list_dot_product({left}, {right}) / sqrt(greatest({squared_norms}, 1))"


def pair_hash_expr(seed: int) -> str:
    return f"('0x' || substr(md5(concat_ws(':', {seed}, user_id, movie_id)), 1, 8))::BIGINT"


def latest_rows_sql(table: str, order_column: str = "seq") -> str:
    return f"""SELECT * FROM {table} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY {order_column} DESC) = 1"""


def estimates_cte(pairs_table: str) -> str:
    """Build the `estimates` CTE, which adds the stored model's predicted rating to `pairs_table` as `estimate`."""
    return f"""
    estimates AS (
        SELECT pairs.*, u.bias IS NOT NULL AS user_known, m.bias IS NOT NULL AS movie_known,
               least(greatest(3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                   + coalesce(list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[]), 0), 1), 5) AS estimate
        FROM {pairs_table} AS pairs
        LEFT JOIN user_factors u ON u.user_id = pairs.user_id
        LEFT JOIN movie_factors m ON m.movie_id = pairs.movie_id)"""


def profiles(like_threshold: float = 3.5) -> str:
    """Build the `profiles` CTE, which counts each user's liked movies per genre from `history`."""
    genre_counts = ", ".join(
        f"sum(vector[{index}])" for index in range(1, len(GENRES) + 1)
    )
    return f"""
    profiles AS (
        SELECT user_id, count(*) AS n_liked, [{genre_counts}] AS counts
        FROM history JOIN catalogue USING (movie_id) WHERE rating >= {like_threshold} GROUP BY user_id)"""


ERROR_METRIC_EXPRS = (
    "sqrt(avg(pow(rating - estimate, 2))) AS rmse, avg(abs(rating - estimate)) AS mae"
)
NORMALIZED_SCORE_EXPR = "(score - min(score) OVER pool) / (max(score) OVER pool - min(score) OVER pool + 1e-6)"

GENRES_CTE = f"""
    genres AS (SELECT unnest({list(GENRES)}) AS genre, unnest(range(1, {len(GENRES) + 1})) AS genre_no)"""

CLEAN_RATINGS_CTE = f"""
    clean AS (SELECT * FROM ({latest_rows_sql("ratings")}) WHERE rating BETWEEN 1 AND 5)"""

ALL_HISTORY_CTE = f"""{CLEAN_RATINGS_CTE},
    history AS (SELECT * FROM clean)"""

TRAINING_HISTORY_CTE = f"""{CLEAN_RATINGS_CTE},
    history AS (SELECT * FROM clean WHERE {pair_hash_expr(42)} % 10000 >= 2000),
    test AS (SELECT * FROM clean WHERE {pair_hash_expr(42)} % 10000 < 2000)"""

CATALOGUE_CTE = f"""
    catalogue AS (SELECT movie_id, title, {GENRE_VECTOR_EXPR} AS vector FROM movies WHERE title IS NOT NULL)"""

ALL_USERS_CTE = """
    askers AS (SELECT user_id, 10 AS n FROM users)"""

PREFERENCES_CTE = f"""{CATALOGUE_CTE}, {GENRES_CTE}, {profiles()},
    preferences AS (
        SELECT user_id, genre, counts[genre_no]::BIGINT AS liked_count, n_liked,
               counts[genre_no] / n_liked AS preference
        FROM profiles JOIN genres ON counts[genre_no] > 0)"""

# The next three CTEs depend on `history`, `catalogue` and `askers` (columns `user_id` and list length `n`).
UNRATED_CTE = """
    choices AS (
        SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM askers) AS a, catalogue AS c
        WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = a.user_id AND h.movie_id = c.movie_id))"""

COLLABORATIVE_LISTS_CTE = f"""{estimates_cte("choices")},
    collaborative_order AS (
        SELECT user_id, movie_id, estimate AS score,
               row_number() OVER (PARTITION BY user_id ORDER BY estimate DESC, movie_id) AS place
        FROM estimates QUALIFY place <= (SELECT greatest(max(n), 100) FROM askers)),
    collaborative AS (
        SELECT user_id, n, place AS rank, movie_id, score
        FROM askers JOIN collaborative_order USING (user_id) WHERE place <= n)"""


def popular_cte(ratings_table: str) -> str:
    return f"""
    popular AS (
        SELECT movie_id, count(*) AS rating_count, round(avg(rating) / 5, 9) AS score,
               row_number() OVER (ORDER BY count(*) DESC, round(avg(rating) / 5, 9) DESC, movie_id) AS place
        FROM {ratings_table} GROUP BY movie_id)"""


POPULAR_CTE = popular_cte("history")

_CONTENT_ORDER_CTE = f"""
    content_order AS (
        (SELECT user_id, movie_id, round({cosine_expr("counts", "vector")}, 9) AS score, 'profile' AS source,
                row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
         FROM choices JOIN profiles USING (user_id) JOIN catalogue USING (movie_id)
         QUALIFY place <= (SELECT greatest(max(n), 100) FROM askers))
        UNION ALL
        SELECT user_id, movie_id, score, 'popular', place
        FROM (SELECT user_id FROM askers EXCEPT SELECT user_id FROM profiles), popular
        WHERE movie_id IN (SELECT movie_id FROM catalogue) AND place <= (SELECT greatest(max(n), 100) FROM askers)),
    content AS (
        SELECT user_id, n, row_number() OVER (PARTITION BY user_id, n ORDER BY place) AS rank, movie_id, score, source
        FROM askers JOIN content_order USING (user_id) WHERE place <= n)"""

CONTENT_LISTS_CTE = f"{POPULAR_CTE}, {_CONTENT_ORDER_CTE}"


def hybrid_lists_cte(cf_weight: float = 0.7, cb_weight: float = 0.3) -> str:
    """Build the `hybrid` CTE, a weighted blend of normalized `collaborative_order` and `content_order` scores."""
    return f"""
    pools AS (
        SELECT model, user_id, n, movie_id, {NORMALIZED_SCORE_EXPR} AS norm
        FROM (SELECT 'cf' AS model, * FROM collaborative_order
              UNION ALL BY NAME SELECT 'cb' AS model, * FROM content_order)
        JOIN askers USING (user_id) WHERE place <= least(3 * n::BIGINT, 100)
        WINDOW pool AS (PARTITION BY model, user_id, n)),
    hybrid AS (
        SELECT *, round({cf_weight}::DOUBLE * cf_norm + {cb_weight}::DOUBLE * cb_norm, 9) AS score,
               row_number() OVER (PARTITION BY user_id, n ORDER BY score DESC, movie_id) AS rank
        FROM (SELECT user_id, n, movie_id, max(if(model = 'cf', norm, 0)) AS cf_norm,
                     max(if(model = 'cb', norm, 0)) AS cb_norm
              FROM pools GROUP BY ALL)
        QUALIFY rank <= n)"""


def all_lists_cte(popular_in: str = "history") -> str:
    """Build the `lists` CTE for all three methods and its dependencies. The caller defines `history` and `askers`."""
    return f"""
    {CATALOGUE_CTE}, {profiles()}, {UNRATED_CTE}, {COLLABORATIVE_LISTS_CTE}, {popular_cte(popular_in)}, {_CONTENT_ORDER_CTE},
    {hybrid_lists_cte()},
    lists AS (
        SELECT 'collaborative' AS method_name, user_id, n, rank, movie_id, score FROM collaborative
        UNION ALL SELECT 'content', user_id, n, rank, movie_id, score FROM content
        UNION ALL SELECT 'hybrid', user_id, n, rank, movie_id, score FROM hybrid)"""


ALL_LISTS_CTE = all_lists_cte()


def content_lists(like_threshold: float = 3.5) -> str:
    """Build the `content` CTE and its dependencies. The caller defines `history` and `askers`."""
    return f"{CATALOGUE_CTE}, {profiles(like_threshold)}, {UNRATED_CTE}, {CONTENT_LISTS_CTE}"


def explanations_cte(pairs_table: str) -> str:
    """Build the `explained` CTE, which adds `matching_genres` and `explanation` columns to `pairs_table`."""
    return f"""
    matches AS (
        SELECT user_id, movie_id, list(genre ORDER BY counts[genre_no] DESC, genre_no) AS names
        FROM (SELECT DISTINCT user_id, movie_id FROM {pairs_table})
        JOIN profiles USING (user_id) JOIN catalogue USING (movie_id)
        JOIN genres ON vector[genre_no] = 1 AND counts[genre_no] * 10 > n_liked * 3 GROUP BY ALL),
    explained AS (
        SELECT * EXCLUDE (names), coalesce(array_to_string(names[1:5], ', '), '') AS matching_genres,
               concat('Recommended because you like ', array_to_string(names[1:3], ', '), ' movies') AS explanation
        FROM {pairs_table} LEFT JOIN matches USING (user_id, movie_id))"""


def neighbours_cte(movies_table: str, n: str = "10", predicate: str = "true") -> str:
    """Build the `neighbours` CTE: the `n` nearest neighbours of each movie in `movies_table` matching `predicate`."""
    return f"""
    sized AS (SELECT movie_id, vector, list_sum(vector) AS n_genres FROM {movies_table}),
    neighbours AS (
        SELECT a.movie_id, b.movie_id AS other_id,
               round(list_dot_product(a.vector, b.vector) / sqrt(greatest(a.n_genres * b.n_genres, 1)), 9)
                   AS similarity_score,
               row_number() OVER (PARTITION BY a.movie_id ORDER BY similarity_score DESC, b.movie_id) AS rank
        FROM (SELECT * FROM sized WHERE {predicate}) a JOIN sized b ON a.movie_id <> b.movie_id QUALIFY rank <= {n})"""
