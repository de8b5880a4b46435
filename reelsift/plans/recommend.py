"""Batch jobs that rank movies for each user, or users for each movie.

Jobs given a `model_dir` load the models published there by a training job instead of refitting them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelsift.defaults import LIKE_THRESHOLD, LIST_LENGTH
from reelsift.functions import genres
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models.audiences import DEFAULT_AUDIENCE_SIZE, find_audiences
from reelsift.models.reasons import explain_blend
from reelsift.models.shortlists import recommend_by_genre_from
from reelsift.operators.cleaning import build_catalogue_from_feed
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import explode_with_rank
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import get_output_store


def recommend_collaborative(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's top `n` unrated movies by predicted rating from the stored factor model."""
    inputs = Inputs(spark, data_dir, model_dir)
    return inputs.collaborative_recommender().recommend(
        inputs.user_ids(), n, "collaborative"
    )


def approx_recommend_collaborative(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
    recall: float = 0.97,
) -> DataFrame:
    """Return each user's approximate top `n` movies from the stored factor model by probing movie clusters."""
    inputs = Inputs(spark, data_dir, model_dir)
    recs = replace(inputs.collaborative_recommender(), recall=recall).lists(
        inputs.user_ids(), ["collaborative"], n
    )
    return explode_with_rank(recs, "collaborative").withColumnRenamed(
        "score", "predicted_rating"
    )


def recommend_content(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the unrated movies most similar to each user's genre profile, or popular movies for users without one."""
    inputs = Inputs(spark, data_dir, model_dir)
    return inputs.content_recommender().recommend(inputs.user_ids(), n, "content")


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Blend each user's collaborative and content-based scores, weighted 70/30, and publish `recommendations`."""
    inputs = Inputs(spark, data_dir, model_dir)
    recs = inputs.recommender().recommend(inputs.user_ids(), n, "hybrid")
    return get_output_store(spark, output_dir, "hybrid").write("recommendations", recs)


def recommend_popular(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most popular movies to cold-start users, who have not yet liked any catalogue movie."""
    inputs = Inputs(spark, data_dir)
    content_model = inputs.content_recommender().content
    cold_start_users = inputs.user_ids().join(
        content_model.profiles, "user_id", "left_anti"
    )
    popular_movies = content_model.popular_shelf(n).select("shelf").scalar()
    recs = explode_with_rank(
        cold_start_users.withColumn("shelf", popular_movies), "shelf"
    )
    with_titles = lookup_join(
        recs, content_model.catalogue.select("movie_id", "title"), "movie_id"
    )
    return with_titles.select(
        "user_id",
        "rank",
        "movie_id",
        "title",
        "rating_count",
        col("score").alias("content_score"),
    )


def recommend_including_rated(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's top `n` movies per model, including already rated ones, e.g. for a "watch again" list."""
    inputs = Inputs(spark, data_dir, model_dir)
    recommender = inputs.recommender()
    recs = recommender.entries(
        inputs.user_ids(), ["collaborative", "content"], n, exclude_rated=False
    )
    rated = recommender.rated.withColumn("already_rated", lit(True))
    flagged = (
        recs.filter(col("rank").isNotNull())
        .join(rated, RATING_KEY_COLUMNS, "left")
        .fillna(False)
    )
    return flagged.select(
        "user_id", "method_name", "rank", "movie_id", "score", "already_rated"
    )


def recommend_new_movies(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the best-matching new movies from `movie_updates` to each user with a genre profile."""
    inputs = Inputs(spark, data_dir)
    new_movies = build_catalogue_from_feed(inputs.table("movie_updates")).join(
        inputs.table("movies"), "movie_id", "left_anti"
    )
    return recommend_by_genre_from(
        inputs.content_recommender(), inputs.user_ids(), new_movies, n
    )


def find_movie_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = DEFAULT_AUDIENCE_SIZE,
    like_threshold: float = LIKE_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish `audiences`: each movie's top `n` users among those who have not rated it, and its audience size."""
    inputs = Inputs(spark, data_dir, model_dir)
    audiences = find_audiences(
        inputs.collaborative_recommender(), inputs.user_ids(), n, like_threshold
    )
    return get_output_store(spark, output_dir, "audiences").write(
        "audiences", audiences
    )


def explain_content_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return profile-based recommendations with their matching genres and explanation text."""
    inputs = Inputs(spark, data_dir)
    recommender = inputs.content_recommender()
    profiles = recommender.content.profiles.join(inputs.user_ids(), "user_id")
    # Compute favourite genres once per user and pass the column through with the recommendations.
    users = profiles.select("user_id", genres.favourite_genres().alias("favourites"))
    recs = explode_with_rank(
        recommender.without_fallback().lists(users, ["content"], n), "content"
    )
    explained = recommender.with_catalogue(recs, "genre_set").withColumns(
        genres.explanation_columns()
    )
    return explained.select(
        "user_id", "rank", "movie_id", "matching_genres", "explanation"
    )


def explain_hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Return hybrid recommendations with their scores and reason: collaborative, genre or popular."""
    inputs = Inputs(spark, data_dir, model_dir)
    return explain_blend(inputs.recommender(), inputs.user_ids(), n)
