"""Content recommendations from a pruned candidate set instead of the full catalogue.

Excluding rated movies can leave too few candidates for a user who has rated many of them. These
users are identified first and fall back to ranking the full catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelsift.defaults import LIST_LENGTH
from reelsift.models.recommender import Recommender
from reelsift.models.similarity import top_n_per_genre_set
from reelsift.operators.joins import lookup_join
from reelsift.sources.workspace import materialize


def recommend_by_genre_from(
    recommender: Recommender, users: DataFrame, movies: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the exact top `n` of `movies` by genre for each user with a profile.

    Only the first `2n` movies of each genre set are ranked, so the cost per user does not grow with
    the number of movies. Users who rated more than `n` candidates in any one set are ranked against
    all `movies` to keep the result exact.
    """
    candidates = top_n_per_genre_set(movies, 2 * n)
    rated_candidates = lookup_join(
        recommender.rated,
        candidates.select("movie_id", "genre_set"),
        "movie_id",
        "inner",
    )
    heavy_raters = (
        rated_candidates.groupBy("user_id", "genre_set")
        .count()
        .filter(col("count") > n)
    )
    full_recommender = recommender.choosing_from(movies).without_fallback()
    pruned_recommender = full_recommender.choosing_from(candidates)
    heavy_raters = materialize(users.join(heavy_raters, "user_id", "left_semi"))
    if heavy_raters.isEmpty():
        return pruned_recommender.recommend(users, n, "content").drop("source")
    recommendations = pruned_recommender.recommend(
        users.join(heavy_raters, "user_id", "left_anti"), n, "content"
    )
    return recommendations.unionByName(
        full_recommender.narrowed_to(heavy_raters).recommend(heavy_raters, n, "content")
    ).drop("source")
