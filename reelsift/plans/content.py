"""Genre-based jobs: movie features, user profiles and movie similarity."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.defaults import LIST_LENGTH
from reelsift.models import similarity
from reelsift.operators.profiles import fit_profiles, profiles_to_preferences
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import get_output_store


def movie_genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the genre flags of catalogue movies to a long-format feature table with L2-normalized weights."""
    return similarity.genre_features(Inputs(spark, data_dir).catalogue())


def user_genre_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's genre preferences and publish them as the `preferences` table."""
    inputs = Inputs(spark, data_dir)
    profiles = fit_profiles(inputs.ratings(), inputs.catalogue())
    return get_output_store(spark, output_dir, "profiles").write(
        "preferences", profiles_to_preferences(profiles)
    )


def movie_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edge table with the cosine similarity of every pair of catalogue movies that share a genre."""
    return similarity.similarity_edges(Inputs(spark, data_dir).catalogue())


def similar_movies(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Find the `n` most similar movies by genre for every catalogue movie."""
    return similarity.find_all_similar_movies(Inputs(spark, data_dir).catalogue(), n)
