"""Cosine similarity between movies based on their genre vectors.

Even a large catalogue has few distinct genre sets, and movies with the same set have identical
vectors. Similarity is therefore computed between genre sets and then joined back to movies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
)

from reelsift.functions import genres
from reelsift.models.content import cosine_scoring
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import top_per_group, explode_with_rank
from reelsift.operators.sizing import task_count
from reelsift.operators.top_movies import ListSpec, rank_movies
from reelsift.sources.workspace import materialize


def genre_features(catalogue: DataFrame) -> DataFrame:
    """Return one row per movie and genre, with weights L2-normalised per movie."""
    return _explode_genres(catalogue).select(
        "movie_id",
        genres.genre_name(col("bit")).alias("genre"),
        (col("bit").cast("bigint") + 1).alias("genre_no"),
        (1 / sqrt(bit_count("genre_set"))).alias("unit_weight"),
    )


def top_n_per_genre_set(catalogue: DataFrame, n: int) -> DataFrame:
    """Return the `n` lowest-id movies per genre set, the only ones that can rank in a genre-based top `n`."""
    return materialize(
        top_per_group(catalogue, ["genre_set"], ["movie_id"], n).drop("rank")
    )


def find_similar_movies(
    queries: DataFrame, catalogue: DataFrame, length: Column, max_length: int
) -> DataFrame:
    """Return the `length` most similar other movies for each query's `movie_id`, breaking ties by lowest id.

    Adds `rank`, `other_id`, `other_title` and `similarity_score`. Movies missing from the catalogue
    yield no rows. Every `length` must be between 1 and `max_length`.
    """
    key_columns = ["genre_set", "length"]
    keyed_queries = lookup_join(
        queries, catalogue.select("movie_id", "genre_set"), "movie_id", "inner"
    )
    keyed_queries = keyed_queries.withColumn(
        "length", length.cast("bigint")
    ).withColumn("question", struct(*key_columns))

    # Fetch one extra neighbour, because the results for a genre set may include the query movie itself.
    candidates = top_n_per_genre_set(catalogue, max_length + 1)
    distinct_keys = (
        keyed_queries.select(key_columns).distinct().repartition(task_count(candidates))
    )
    list_specs = {
        "nearest": ListSpec(cosine_scoring(genres.genre_vector()), col("length") + 1)
    }
    neighbours_by_key = rank_movies(
        distinct_keys, key_columns, candidates, list_specs
    ).select(struct(*key_columns).alias("question"), "nearest")

    other_movies = F.filter(
        "nearest", lambda entry: entry["movie_id"] != col("movie_id")
    )
    renamed = other_movies.cast(
        "array<struct<other_id: bigint, similarity_score: double>>"
    )
    nearest = F.slice(renamed, 1, least("length", size("nearest")).cast("int"))
    with_neighbours = lookup_join(
        keyed_queries,
        materialize(neighbours_by_key),
        "question",
        "inner",
        list_length=max_length + 1,
    )
    lists = with_neighbours.select(*queries.columns, nearest.alias("nearest"))
    titles = candidates.selectExpr("movie_id AS other_id", "title AS other_title")
    with_titles = lookup_join(explode_with_rank(lists, "nearest"), titles, "other_id")
    return with_titles.select(
        *queries.columns, "rank", "other_id", "other_title", "similarity_score"
    )


def find_all_similar_movies(catalogue: DataFrame, n: int) -> DataFrame:
    """Run `find_similar_movies` for every movie in the catalogue."""
    return find_similar_movies(catalogue.select("movie_id"), catalogue, lit(n), n)


def similarity_edges(catalogue: DataFrame) -> DataFrame:
    """Return each unordered pair of movies that share a genre, with `n_shared` and `similarity_score`.

    The output grows quadratically with the catalogue, unlike that of `find_all_similar_movies`.
    """
    movies = catalogue.select("movie_id", "genre_set")
    other_movies = movies.toDF("other_id", "other_set")
    genre_bits = _explode_genres(movies.select("genre_set").distinct())

    # The self-join matches two sets once per shared genre, so deduplicate by keeping only the lowest shared bit.
    shared_mask = col("genre_set").bitwiseAND(col("other_set"))
    set_pairs = (
        genre_bits.join(genre_bits.toDF("other_set", "bit"), "bit")
        .filter(shared_mask % expr("shiftleft(1, bit)") == 0)
        .repartition(task_count(catalogue), "genre_set", "other_set")
        .withColumn(
            "n_shared",
            genres.count_shared_genres("genre_set", "other_set").cast("bigint"),
        )
        .withColumn(
            "similarity_score", genres.genre_mask_cosine("genre_set", "other_set")
        )
    )
    movie_set_pairs = set_pairs.join(movies, "genre_set").repartition(
        task_count(catalogue), "movie_id"
    )
    edges = movie_set_pairs.join(other_movies, "other_set").filter(
        col("movie_id") < col("other_id")
    )
    return edges.select("movie_id", "other_id", "n_shared", "similarity_score")


def _explode_genres(df: DataFrame) -> DataFrame:
    """Explode the `genre_set` bitmask into one row per set `bit`."""
    flags = df.select("*", posexplode(genres.genre_vector()).alias("bit", "present"))
    return flags.filter(col("present") == 1).drop("present")
