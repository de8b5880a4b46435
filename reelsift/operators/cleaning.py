"""Deduplicate and validate the raw rating log and movie table for use by the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, struct, when

from reelsift.functions.genres import genre_mask_from_flags
from reelsift.functions.ratings import RATING_KEY_COLUMNS, has_ids, is_valid
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import latest_per_key
from reelsift.sources.workspace import materialize


def deduplicate_pairs(rating_log: DataFrame, order_col: str = "seq") -> DataFrame:
    """Return the latest row for each user-movie pair, whether or not its rating is valid."""
    return latest_per_key(rating_log.filter(has_ids()), RATING_KEY_COLUMNS, order_col)


def clean_ratings(rating_log: DataFrame, order_col: str = "seq") -> DataFrame:
    """Return the latest row for each pair, dropping the pair entirely if its latest rating is invalid."""
    return deduplicate_pairs(rating_log, order_col).filter(is_valid())


def clean_ratings_by_event_time(rating_log: DataFrame) -> DataFrame:
    """Like `clean_ratings`, but by event time. `overtaken` flags pairs where log order would pick another row.

    Null timestamps are treated as oldest, and ties are broken by log order.
    """
    by_pair = rating_log.filter(has_ids()).groupBy(*RATING_KEY_COLUMNS)
    latest = by_pair.agg(
        F.max(struct("ts", "seq", "rating")).alias("row"),
        F.max("seq").alias("last_seq"),
    )
    is_out_of_order = (col("last_seq") > col("row.seq")).alias("overtaken")
    return latest.select(
        *RATING_KEY_COLUMNS, "row.rating", "row.ts", "row.seq", is_out_of_order
    ).filter(is_valid())


def filter_titled_movies(movies: DataFrame) -> DataFrame:
    """Return the movies with a non-null title, which can be shown to users. Blank titles are kept."""
    return movies.filter(col("title").isNotNull())


def build_catalogue(movies: DataFrame) -> DataFrame:
    """Return the titled movies in the compact schema that the models use: `movie_id`, `title`, `genre_set`."""
    return filter_titled_movies(movies).select(
        "movie_id", "title", genre_mask_from_flags().alias("genre_set")
    )


def build_catalogue_from_feed(feed: DataFrame, order_col: str = "seq") -> DataFrame:
    """Build the catalogue from a feed of full movie records, keeping each movie's latest record if it has a title."""
    records = feed.select(
        "movie_id", "title", genre_mask_from_flags().alias("genre_set"), order_col
    )
    return filter_titled_movies(
        latest_per_key(records.dropna(subset="movie_id"), ["movie_id"], order_col)
    ).drop(order_col)


def find_rating_problems(
    rating_log: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each row that fails a data quality check, with its first `problem` and whether cleaning `dropped` it."""
    latest = materialize(
        deduplicate_pairs(rating_log.select("seq", *RATING_KEY_COLUMNS, "rating"))
    )

    # `seq` is unique, so this join is not skewed no matter how often a pair repeats.
    discarded = rating_log.join(latest.select("seq"), "seq", "left_anti").withColumns(
        {
            "problem": when(has_ids(), "superseded").otherwise("missing_id"),
            "dropped": lit(True),
        }
    )

    enriched = lookup_join(
        latest,
        movies.select("movie_id", col("title").isNotNull().alias("titled")),
        "movie_id",
    )
    enriched = lookup_join(
        enriched, users.select("user_id", lit(True).alias("listed")), "user_id"
    )
    problem = (
        when(col("rating").isNull() | isnan("rating"), "missing_rating")
        .when(~is_valid(), "out_of_range")
        .when(col("titled").isNull(), "unknown_movie")
        .when(~col("titled"), "untitled_movie")
        .when(col("listed").isNull(), "unknown_user")
    )
    flagged = enriched.withColumns({"problem": problem, "dropped": ~is_valid()}).filter(
        col("problem").isNotNull()
    )

    columns = ["seq", *RATING_KEY_COLUMNS, "problem", "dropped"]
    return discarded.select(columns).unionByName(flagged.select(columns))
