"""Genre profiles: per-genre counts of the movies each user likes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, posexplode

from reelsift.defaults import LIKE_THRESHOLD
from reelsift.functions import genres
from reelsift.functions.ratings import is_liked
from reelsift.operators.joins import lookup_join


def build_genre_profiles(
    likes: DataFrame, catalogue: DataFrame, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Build one profile per `key` from rows with `movie_id` and `weight` columns."""
    genre_sets = catalogue.select("movie_id", "genre_set")
    return aggregate_genre_weights(
        lookup_join(
            likes.select(*key, "movie_id", "weight"), genre_sets, "movie_id", "inner"
        ),
        key,
    )


def aggregate_genre_weights(
    likes: DataFrame, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate rows with `genre_set` and `weight` columns into one profile per `key`."""
    liked_counts = genres.sum_per_genre("weight").alias("liked_counts")
    return likes.groupBy(*key).agg(F.sum("weight").alias("n_liked"), liked_counts)


def fit_profiles(
    ratings: DataFrame, catalogue: DataFrame, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return `user_id`, `n_liked` and `liked_counts` for every user who likes at least one catalogue movie."""
    return build_genre_profiles(
        ratings.filter(is_liked(threshold=threshold)).withColumn("weight", lit(1)),
        catalogue,
    )


def profiles_to_preferences(profiles: DataFrame) -> DataFrame:
    """Convert profiles to long format: one row per user and liked genre, with its fraction of the user's likes."""
    counts = profiles.select(
        "user_id", "n_liked", posexplode("liked_counts").alias("bit", "liked_count")
    )
    return counts.filter(col("liked_count") > 0).select(
        "user_id",
        genres.genre_name(col("bit")).alias("genre"),
        "liked_count",
        "n_liked",
        (col("liked_count") / col("n_liked")).alias("preference"),
    )


def fit_profiles_per_threshold(
    ratings: DataFrame, catalogue: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the `fit_profiles` result for each of `thresholds` in a single scan."""
    exploded = ratings.withColumn("threshold", explode(lit(list(thresholds))))
    likes = exploded.filter(is_liked(threshold=col("threshold"))).withColumn(
        "weight", lit(1)
    )
    return build_genre_profiles(likes, catalogue, ["user_id", "threshold"])


def diff_preferences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the user-genre pairs whose preference differs between two profile tables, compared as exact fractions."""

    def prefix_columns(profiles: DataFrame, prefix: str) -> DataFrame:
        return profiles.selectExpr(
            "user_id", f"n_liked AS {prefix}_n", f"liked_counts AS {prefix}_counts"
        )

    joined = (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "user_id", "full")
        .fillna(1, ["old_n", "new_n"])
    )
    per_genre = joined.withColumn("bit", explode(lit(list(genres.GENRE_BITS))))
    old_count, new_count = (
        coalesce(col(f"{prefix}_counts")[col("bit")], lit(0))
        for prefix in ("old", "new")
    )
    return per_genre.filter(
        old_count * col("new_n") != new_count * col("old_n")
    ).select(
        "user_id",
        genres.genre_name(col("bit")).alias("genre"),
        (old_count / col("old_n")).alias("old_preference"),
        (new_count / col("new_n")).alias("new_preference"),
    )
