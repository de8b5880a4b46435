"""Evaluation metrics for rating predictions and ranked recommendation lists, independent of the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from reelsift.defaults import LIKE_THRESHOLD
from reelsift.functions import genres
from reelsift.functions.ratings import RATING_KEY_COLUMNS, is_liked
from reelsift.functions.scores import dot_product, round_score
from reelsift.operators.joins import lookup_join

ERROR_SUMS = ["n_ratings", "squared_error", "absolute_error"]


def compute_error_sums(predictions: DataFrame, *by: str | Column) -> DataFrame:
    """Compute the row count and error sums of `predicted_rating` against `rating`, as additive partial aggregates."""
    error = col("rating") - col("predicted_rating")
    aggs = (F.count("*"), F.sum(error * error), F.sum(F.abs(error)))
    return predictions.groupBy(*by).agg(
        *(agg.alias(name) for name, agg in zip(ERROR_SUMS, aggs))
    )


def error_metrics_from_sums(sums: DataFrame) -> DataFrame:
    """Derive `n_ratings`, `rmse` and `mae` from the output of `compute_error_sums`."""
    rmse = sqrt(try_divide("squared_error", "n_ratings"))
    mae = try_divide("absolute_error", "n_ratings")
    return sums.withColumns({"rmse": rmse, "mae": mae}).drop(
        "squared_error", "absolute_error"
    )


def compute_error_metrics(predictions: DataFrame, *by: str | Column) -> DataFrame:
    """Compute `n_ratings`, `rmse` and `mae` per group, or as a single row if `by` is empty."""
    return error_metrics_from_sums(compute_error_sums(predictions, *by))


def errors_by_attribute(
    predictions: DataFrame, users: DataFrame, attributes: dict[str, Column]
) -> DataFrame:
    """Compute error metrics per value of each user attribute. Null values and unmatched users count as "unknown".

    Errors are pre-aggregated per user, so highly active users do not skew the join.
    """
    segments = {
        name: coalesce(value.cast("string"), lit("unknown"))
        for name, value in attributes.items()
    }
    per_user = (
        compute_error_sums(predictions, "user_id")
        .join(users, "user_id", "left")
        .withColumns(segments)
    )
    unpivoted = per_user.unpivot(ERROR_SUMS, list(segments), "attribute", "group_name")
    sums = (F.sum(name).alias(name) for name in ERROR_SUMS)
    return error_metrics_from_sums(
        unpivoted.groupBy("attribute", "group_name").agg(
            F.count("*").alias("n_users"), *sums
        )
    )


def relevant_pairs(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return the user-movie pairs that count as a hit when recommended."""
    return ratings.filter(is_liked(threshold=threshold)).select(RATING_KEY_COLUMNS)


def count_relevant_per_user(relevant: DataFrame) -> DataFrame:
    """Count each user's relevant movies as `n_relevant`. Only these users can be evaluated."""
    return relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))


def summarize_relevant_per_user(relevant: DataFrame) -> DataFrame:
    """Return `n_relevant` and `relevant_bits`, a 64-bit single-hash Bloom filter of relevant movies, per user."""
    bloom_filter = bit_or(_movie_hash_bit()).alias("relevant_bits")
    return relevant.groupBy("user_id").agg(
        F.count("*").alias("n_relevant"), bloom_filter
    )


def mark_hits(entries: DataFrame, relevant: DataFrame) -> DataFrame:
    """Add a `hit` column that is 1 for a relevant pair and 0 otherwise."""
    return entries.join(
        relevant.withColumn("hit", lit(1)), RATING_KEY_COLUMNS, "left"
    ).fillna(0, ["hit"])


def precision_recall_per_list(
    entries: DataFrame, relevant: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at `k` for each user's list. A metric is 0 if its denominator is 0."""
    is_hit = (col("hit") == 1) & (col("rank") <= k)
    hits = (
        mark_hits(entries, relevant)
        .groupBy(*by, "user_id")
        .agg(count_if(is_hit).alias("n_hits"))
    )
    return hits.join(count_relevant_per_user(relevant), "user_id", "left").select(
        *by,
        "user_id",
        coalesce("n_relevant", lit(0)).alias("n_relevant"),
        "n_hits",
        _divide_or_zero(col("n_hits"), lit(k)).alias("precision_at_k"),
        _divide_or_zero(col("n_hits"), col("n_relevant")).alias("recall_at_k"),
    )


def mean_precision_recall(
    entries: DataFrame,
    relevant: DataFrame,
    k: int,
    by: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Compute `users_evaluated` and the mean `precision_at_k` and `recall_at_k`, which are 0 if there are no users.

    `entries` holds the lists of the users to evaluate, truncated to `k`, with each user's `n_relevant`. An
    empty list is represented by one row with a null rank. `extra_aggs` adds aggregates over the same entries.
    """
    return (
        mark_hits(entries, relevant)
        .groupBy(*by)
        .agg(
            *_precision_recall_aggs(count_if(is_first_entry()), k),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def precision_recall_with_coverage(
    entries: DataFrame, relevant: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Compute the `mean_precision_recall` metrics and the distinct movie count `n_listed` per group.

    `entries` must include the columns from `summarize_relevant_per_user`. Entries rejected by the Bloom
    filter are definite misses and are counted per movie map-side, so only possible hits are shuffled
    individually and looked up in `relevant`.
    """
    is_possible_hit = col("relevant_bits").bitwiseAND(_movie_hash_bit()) != 0
    user_cols = (
        when(is_possible_hit, col(name)).alias(name)
        for name in ("user_id", "n_relevant")
    )
    count_aggs = F.count("*").alias("n_entries"), count_if(is_first_entry()).alias(
        "n_lists"
    )
    entry_counts = entries.groupBy(*by, "movie_id", *user_cols).agg(*count_aggs)
    with_hits = mark_hits(entry_counts, relevant).withColumn(
        "hit", col("hit") * col("n_entries")
    )
    return with_hits.groupBy(*by).agg(
        *_precision_recall_aggs(F.sum("n_lists"), k),
        count_distinct("movie_id").alias("n_listed"),
    )


def is_first_entry() -> Column:
    """Return a predicate that is true for exactly one row of each list, including empty lists."""
    return coalesce("rank", lit(1)) == 1


def precision_recall_curve(
    entries: DataFrame, relevant: DataFrame, max_k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean precision and recall at every `k` up to `max_k`, over users with a relevant movie.

    Hits are pre-aggregated per rank, so only those few rows are exploded for each `k`.
    """
    with_hits = mark_hits(
        entries.filter(col("rank") <= max_k).join(
            count_relevant_per_user(relevant), "user_id"
        ),
        relevant,
    )
    per_rank = with_hits.groupBy(*by, "rank").agg(
        F.count("*").alias("lists"),
        F.sum("hit").alias("hits"),
        F.sum(col("hit") / col("n_relevant")).alias("recall"),
    )
    n_users = F.max("lists")
    return (
        per_rank.withColumn("k", explode(sequence("rank", lit(max_k))))
        .groupBy(*by, "k")
        .agg(
            n_users.alias("users_evaluated"),
            (F.sum("hits") / (n_users * col("k"))).alias("precision_at_k"),
            (F.sum("recall") / n_users).alias("recall_at_k"),
        )
    )


def coverage(
    entries: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of the catalogue that appears in any list, or null if the catalogue is empty."""
    joined = lookup_join(
        entries,
        catalogue.selectExpr("movie_id", "movie_id AS catalogue_id"),
        "movie_id",
    )
    counts = joined.groupBy(*by).agg(
        count_if(is_first_entry()).alias("n_users"),
        count_distinct("catalogue_id").alias("n_recommended"),
    )
    with_catalogue_size = counts.withColumn(
        "n_catalogue", lit(catalogue.count()).cast("bigint")
    )
    return with_catalogue_size.withColumn(
        "coverage", try_divide("n_recommended", "n_catalogue")
    )


def diversity(
    entries: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute intra-list diversity: one minus the mean pairwise genre cosine similarity of a list's catalogue movies.

    The result is null for fewer than two movies. No self-join is needed, because the squared norm of
    the sum of the movies' unit vectors equals the sum of the cosines of all ordered pairs, self-pairs included.
    """
    with_genres = lookup_join(
        entries, catalogue.select("movie_id", "genre_set"), "movie_id"
    )
    weighted = with_genres.withColumn(
        "weight", try_divide(lit(1), sqrt(bit_count("genre_set")))
    )
    sums = weighted.groupBy(*by, "user_id").agg(
        F.count("genre_set").alias("n_movies"),
        coalesce(bit_count(bit_or("genre_set")), lit(0))
        .cast("bigint")
        .alias("n_genres"),
        F.count("weight").alias("n_with_genre"),
        genres.sum_per_genre("weight").alias("total"),
    )
    cosine_sum = coalesce(
        dot_product("total", "total", len(genres.GENRES)) - col("n_with_genre"),
        lit(0.0),
    )
    mean_cosine = try_divide(cosine_sum, col("n_movies") * (col("n_movies") - 1))
    return sums.select(
        *by,
        "user_id",
        "n_movies",
        "n_genres",
        round_score(1 - mean_cosine).alias("diversity"),
    )


def _precision_recall_aggs(users: Column, k: int) -> list[Column]:
    return [
        users.alias("users_evaluated"),
        _divide_or_zero(F.sum("hit"), users * k).alias("precision_at_k"),
        _divide_or_zero(F.sum(col("hit") / col("n_relevant")), users).alias(
            "recall_at_k"
        ),
    ]


def _movie_hash_bit() -> Column:
    return expr("shiftleft(1L, pmod(hash(bigint(movie_id)), 64))")


def _divide_or_zero(total: Column, count: Column) -> Column:
    return coalesce(try_divide(total, count), lit(0.0))
