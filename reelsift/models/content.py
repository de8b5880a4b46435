"""Content-based model: movies and user profiles are genre vectors, compared by cosine similarity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, when

from reelsift.defaults import LIKE_THRESHOLD, MAX_RATING
from reelsift.functions import genres
from reelsift.functions.scores import round_score
from reelsift.kernels.scores import rounded_cosines
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import number_rows, explode_with_rank
from reelsift.operators.profiles import fit_profiles
from reelsift.operators.shelves import ScoreBound, make_bound_terms
from reelsift.operators.statistics import popularity
from reelsift.operators.top_movies import Scoring

PROFILE_NOT_FOUND = "User profile not found"
MOVIE_NOT_FOUND = "Movie not found"

# Popular lists up to this length use a per-partition top-k; longer ones need a global sort of all movies.
MAX_TOP_K = 10_000


def cosine_scoring(asker_vector: Column) -> Scoring:
    """Build a `Scoring` for the cosine similarity between a vector of genre counts and each movie's `genre_set`."""
    upper_bound = ScoreBound(
        make_bound_terms(1.0, 0.0), make_bound_terms(0.0, 0.0), 0.0, 1.0
    )
    return Scoring(
        asker_vector,
        genres.genre_vector(),
        len(genres.GENRES),
        rounded_cosines,
        upper_bound,
    )


@dataclass(frozen=True)
class ContentModel:
    """The `catalogue` with its genre sets, user `profiles`, and a `popularity` fallback for users without a profile."""

    catalogue: DataFrame
    profiles: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, catalogue: DataFrame, threshold: float = LIKE_THRESHOLD
    ) -> "ContentModel":
        """Build the model from cleaned ratings. Evaluation is lazy, so a query computes only the parts it uses."""
        return cls(
            catalogue, fit_profiles(ratings, catalogue, threshold), popularity(ratings)
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `content_score`, which is null if the user has no profile or the movie is not in the catalogue."""
        return self._joined(pairs).select(
            *pairs.columns, genres.profile_cosine().alias("content_score")
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add `title`, `matching_genres` and `explanation`, or an `error` if the profile or movie is missing."""
        error = when(col("n_liked").isNull(), PROFILE_NOT_FOUND).when(
            col("genre_set").isNull(), MOVIE_NOT_FOUND
        )
        joined = self._joined(pairs).withColumns(
            {"favourites": genres.favourite_genres(), "error": error}
        )
        output_cols = {"title": col("title")} | genres.explanation_columns()
        masked_cols = (
            when(col("error").isNull(), column).alias(name)
            for name, column in output_cols.items()
        )
        return joined.select(*pairs.columns, *masked_cols, "error")

    def popular_shelf(self, n: int) -> DataFrame:
        """Return one row with `source` "popular" and a `shelf` array of the catalogue movies among the `n` most rated.

        Each entry is `(place, movie_id, score, rating_count)`. `place` is ranked before non-catalogue
        movies are dropped, so the list for any smaller `n` is the entries with `place <= n`.
        """
        score = round_score(col("avg_rating") / MAX_RATING)
        sort_key = struct(
            (-col("rating_count")).alias("fewer"), (-score).alias("worse"), "movie_id"
        )
        movies = self.popularity.select(
            sort_key.alias("order"), "movie_id", score.alias("score"), "rating_count"
        )
        if n <= MAX_TOP_K:
            top_movies = (
                movies.orderBy("order")
                .limit(n)
                .agg(sort_array(collect_list(struct("*"))).alias("leaders"))
            )
            ranked = explode_with_rank(top_movies, "leaders")
        else:
            ranked = number_rows(movies, ["order"], "rank").filter(col("rank") <= n)
        entry = struct(col("rank").alias("place"), "movie_id", "score", "rating_count")
        # A plain literal `source` would be constant-folded, turning any join on it into a nested loop join.
        source = F.max(lit("popular")).alias("source")
        return ranked.join(self.catalogue, "movie_id").agg(
            source, sort_array(collect_list(entry)).alias("shelf")
        )

    def _joined(self, pairs: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, self.profiles, "user_id"), self.catalogue, "movie_id"
        )
