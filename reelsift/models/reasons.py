"""Explanations for hybrid recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, create_map, lit, when

from reelsift.functions.pools import candidate_pool_size
from reelsift.models.recommender import Recommender, validate_list_arguments
from reelsift.operators.ordering import explode_with_rank
from reelsift.sources.workspace import materialize

EXPLANATION_TEMPLATES = {
    "collaborative": "Recommended because the ratings of other viewers suggest that you would rate it highly",
    "genre": "Recommended because its genres come closest to those of the movies you like",
    "popular": "Recommended because it is one of the most rated movies",
}


def explain_blend(recommender: Recommender, users: DataFrame, n: int) -> DataFrame:
    """Return each user's hybrid recommendations with their scores, a `reason` and an `explanation`.

    The reason is the model that contributes more to the hybrid score. Ties go to the collaborative model
    if the movie is among its candidates. The content model's reason is "genre", or "popular" for a user
    without a profile. A "genre" explanation lists the user's favourite genres that match the movie, if any.
    """
    validate_list_arguments(n, ["hybrid"])
    lengths = {"hybrid": lit(n), "collaborative": candidate_pool_size(lit(n))}
    lists = recommender.lists_by_row(users, lengths, n).withColumn(
        "collaborative", col("collaborative.movie_id")
    )
    cf_margin = F.round(
        recommender.cf_weight * col("cf_norm") - recommender.cb_weight * col("cb_norm"),
        9,
    )
    reason = (
        when(
            (cf_margin >= 0) & array_contains("collaborative", col("movie_id")),
            "collaborative",
        )
        .when(col("source") == "popular", "popular")
        .otherwise("genre")
    )
    entries = (
        explode_with_rank(lists, "hybrid")
        .withColumn("reason", reason)
        .drop("collaborative", "source")
    )
    explained = recommender.with_catalogue(
        recommender.explain(materialize(entries)).drop("title"), "title"
    )

    default_explanation = create_map(
        *(lit(part) for item in EXPLANATION_TEMPLATES.items() for part in item)
    )[col("reason")]
    has_genre_explanation = (col("reason") == "genre") & (col("matching_genres") != "")
    return explained.select(
        *users.columns,
        *("rank", "movie_id", "title", "cf_norm", "cb_norm"),
        col("score").alias("hybrid_score"),
        "predicted_rating",
        "reason",
        coalesce("matching_genres", lit("")).alias("matching_genres"),
        when(has_genre_explanation, col("explanation"))
        .otherwise(default_explanation)
        .alias("explanation"),
    )
