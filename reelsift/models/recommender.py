"""Public API for generating collaborative, content and hybrid recommendations for users or requests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from reelsift.defaults import (
    COLLABORATIVE_WEIGHT,
    CONTENT_WEIGHT,
    LIKE_THRESHOLD,
    LIST_LENGTH,
    MAX_CANDIDATE_POOL_SIZE,
    METHODS,
)
from reelsift.functions.pools import blend_candidates, candidate_pool_size
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.kernels.probing import ClusteredIndex
from reelsift.models.content import ContentModel, cosine_scoring
from reelsift.models.factors import FactorModel
from reelsift.models.saved import require_complete_model
from reelsift.models.training import DEFAULT_TRAINING, TrainingSettings, fit_factors
from reelsift.operators.joins import lookup_join, prefilter
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.sizing import fits_broadcast, task_count
from reelsift.operators.top_movies import ListSpec, rank_movies
from reelsift.sources.store import Snapshot
from reelsift.sources.workspace import materialize

# Additional output columns for each recommendation method.
_DETAIL_COLUMNS = {
    "collaborative": ["score AS predicted_rating"],
    "content": ["score AS content_score", "source"],
    "hybrid": ["cf_norm", "cb_norm", "score AS hybrid_score"],
}

# Popularity fallback lists of up to this many movies are broadcast without truncation.
MAX_BROADCAST_SHELF = 1000


@dataclass(frozen=True)
class Recommender:
    """Hybrid recommender holding both models, the `rated` user-movie pairs and the blend weights.

    Without `factors`, only the content method is available. A content model fitted on separate
    ratings excludes the pairs in `content_rated` instead of `rated`. A `recall` below 1 enables cheaper
    approximate search, which retrieves about that fraction of the exact collaborative top-N.
    """

    content: ContentModel
    rated: DataFrame
    factors: FactorModel | None = None
    cf_weight: float = COLLABORATIVE_WEIGHT
    cb_weight: float = CONTENT_WEIGHT
    content_rated: DataFrame | None = None
    recall: float = 1.0

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        catalogue: DataFrame,
        factors: FactorModel | None = None,
        weights: Sequence[float] = (COLLABORATIVE_WEIGHT, CONTENT_WEIGHT),
        like_threshold: float = LIKE_THRESHOLD,
        content_ratings: DataFrame | None = None,
    ) -> "Recommender":
        """Fit a content model to cleaned, materialized `ratings` and combine it with a fitted factor model.

        `weights` are the collaborative and content blend weights, in that order. If given, `content_ratings`
        replaces `ratings` for the profiles, popularity and exclusions of content recommendations.
        """
        content = ContentModel.fit(
            ratings if content_ratings is None else content_ratings,
            catalogue,
            like_threshold,
        )
        content_rated = (
            None
            if content_ratings is None
            else content_ratings.select(RATING_KEY_COLUMNS)
        )
        return cls(
            content,
            ratings.select(RATING_KEY_COLUMNS),
            factors,
            *weights,
            content_rated=content_rated,
        )

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        catalogue: DataFrame,
        snapshot: Snapshot,
        settings: TrainingSettings = DEFAULT_TRAINING,
        weights: Sequence[float] = (COLLABORATIVE_WEIGHT, CONTENT_WEIGHT),
        like_threshold: float = LIKE_THRESHOLD,
        content_ratings: DataFrame | None = None,
    ) -> "Recommender":
        """Fit both models to cleaned, materialized `ratings` (see `of`) and save them to the snapshot being published."""
        fit_factors(ratings, settings, snapshot)
        return cls.of(
            ratings, catalogue, None, weights, like_threshold, content_ratings
        ).save(snapshot)

    def recommend(
        self,
        users: DataFrame,
        n: int = LIST_LENGTH,
        method: str = "hybrid",
        exclude_rated: bool = True,
    ) -> DataFrame:
        """Return the top `n` movies for each row of `users`, whose rows must be distinct.

        Adds `rank`, `movie_id`, `title` and the method's score. Hybrid rows also include both normalised
        scores. Content rows include their `source`: "profile", or "popular" for users without a profile.
        """
        entries = self.with_catalogue(
            explode_with_rank(self.lists(users, [method], n, exclude_rated), method),
            "title",
        )
        return entries.selectExpr(
            *users.columns, "rank", "movie_id", "title", *_DETAIL_COLUMNS[method]
        )

    def entries(
        self,
        users: DataFrame,
        methods: Sequence[str],
        n: int = LIST_LENGTH,
        exclude_rated: bool = True,
    ) -> DataFrame:
        """Run several methods in one pass and return rows of `method_name`, `rank`, `movie_id` and `score`.

        An empty list yields one row with a null rank, so that the user is still counted in evaluation.
        """
        lists = self.lists(users, methods, n, exclude_rated)
        method_structs = (
            struct(lit(name).alias("method_name"), plain_list(name).alias("list"))
            for name in methods
        )
        unpivoted = lists.select(*users.columns, inline(array(*method_structs)))
        return explode_with_rank(unpivoted, "list", keep_empty=True)

    def lists(
        self,
        users: DataFrame,
        methods: Sequence[str],
        n: int,
        exclude_rated: bool = True,
    ) -> DataFrame:
        """Add one array column of recommendations per method to `users`, whose rows must be distinct."""
        validate_list_arguments(n, methods)
        lengths = {method: lit(n) for method in methods}
        return self.lists_by_row(users, lengths, n, exclude_rated)

    def lists_by_row(
        self,
        askers: DataFrame,
        lengths: dict[str, Column],
        max_length: int,
        exclude_rated: bool = True,
    ) -> DataFrame:
        """Like `lists`, but with a per-row list length for each method, between 0 and `max_length`."""
        pool_size = (
            candidate_pool_size(lengths["hybrid"]) if "hybrid" in lengths else lit(0)
        )
        models = [
            name
            for name in ("collaborative", "content")
            if name in lengths or "hybrid" in lengths
        ]
        limits = {
            name: greatest(lengths.get(name, lit(0)), pool_size) for name in models
        }
        ranked = self._rank(askers, limits, exclude_rated)
        if "content" in models:
            ranked = self._with_shelf(
                ranked, limits["content"], max(max_length, MAX_CANDIDATE_POOL_SIZE)
            )

        def build_list(method: str, length: Column) -> Column:
            if method != "hybrid":
                return _top_entries(method, length)
            return blend_candidates(
                _top_entries("collaborative", pool_size),
                _top_entries("content", pool_size),
                length,
                self.cf_weight,
                self.cb_weight,
            )

        list_columns = [
            build_list(method, length).alias(method)
            for method, length in lengths.items()
        ]
        return ranked.select(
            *askers.columns, *(["source"] if "content" in models else []), *list_columns
        )

    def _rank(
        self, askers: DataFrame, limits: dict[str, Column], exclude_rated: bool
    ) -> DataFrame:
        """Join user factors and profiles under one partitioning, then rank the catalogue with each model."""
        passthrough_columns, movies, list_specs = (
            askers.columns,
            self.content.catalogue,
            {},
        )
        # Size partitions for the user factors too: each task sorts them, and they are much larger than the ids.
        join_inputs = [
            askers,
            *([self._factor_model().users] if "collaborative" in limits else []),
        ]
        askers = askers.repartition(max(map(task_count, join_inputs)), "user_id")
        if "collaborative" in limits:
            factors = self._factor_model()
            askers = askers.join(factors.side("user"), "user_id", "left")
            movies = movies.join(factors.side("movie"), "movie_id", "left")
            scoring = factors.scoring()
            if self.recall < 1:
                scoring = replace(
                    scoring, index=partial(ClusteredIndex, recall=self.recall)
                )
            list_specs["collaborative"] = ListSpec(
                scoring, limits["collaborative"], self.rated
            )
        if "content" in limits:
            # Profiles may share an extra join key with the input rows, such as the threshold in a parameter sweep.
            join_keys = [
                name
                for name in self.content.profiles.columns
                if name in passthrough_columns
            ]
            askers = askers.join(self.content.profiles.hint("merge"), join_keys, "left")
            askers = askers.withColumn(
                "source", when(col("n_liked").isNull(), "popular").otherwise("profile")
            )
            passthrough_columns = [*passthrough_columns, "source"]
            rated = self.rated if self.content_rated is None else self.content_rated
            list_specs["content"] = ListSpec(
                cosine_scoring(col("liked_counts")), limits["content"], rated
            )
        if not exclude_rated:
            list_specs = {
                name: spec._replace(rated=None) for name, spec in list_specs.items()
            }
        return rank_movies(askers, passthrough_columns, movies, list_specs)

    def _with_shelf(
        self, ranked: DataFrame, limit: Column, max_limit: int
    ) -> DataFrame:
        """Add the popularity fallback list as `shelf` to rows without a profile.

        A list too long to broadcast is truncated to each row's `limit` before the join.
        """
        fallback = self.content.popular_shelf(max_limit)
        if max_limit <= MAX_BROADCAST_SHELF:
            return ranked.join(broadcast(fallback), "source", "left")
        ranked = materialize(
            ranked.withColumn("shelf_depth", when(col("source") == "popular", limit))
        )
        fallback_by_limit = (
            ranked.select("source", "shelf_depth").distinct().join(fallback, "source")
        )
        truncated = fallback_by_limit.selectExpr(
            "shelf_depth", "filter(shelf, entry -> entry.place <= shelf_depth) AS shelf"
        )
        return lookup_join(
            ranked, materialize(truncated), "shelf_depth", list_length=max_limit
        )

    def _factor_model(self) -> FactorModel:
        if self.factors is None:
            raise ValueError(
                "this recommender has no factor model, so it can only make content lists"
            )
        return self.factors

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add the content model's explanation and the `predicted_rating`, rounded half-even to two decimals."""
        predictions = (
            self._factor_model()
            .predict(pairs)
            .select(*pairs.columns, "predicted_rating")
        )
        return self.content.explain(predictions).withColumn(
            "predicted_rating", bround("predicted_rating", 2)
        )

    def with_catalogue(self, entries: DataFrame, column: str) -> DataFrame:
        """Join a catalogue column, such as the title, onto `entries`."""
        movies = self.content.catalogue.select("movie_id", column)
        # A salted join scans its input twice, so materialize the entries to avoid an expensive recomputation.
        return lookup_join(
            entries if fits_broadcast(movies) else materialize(entries),
            movies,
            "movie_id",
        )

    def without_fallback(self) -> "Recommender":
        """Return a copy with no popularity fallback, so users without a profile get an empty content list."""
        return replace(
            self,
            content=replace(self.content, popularity=self.content.popularity.limit(0)),
        )

    def choosing_from(self, movies: DataFrame) -> "Recommender":
        """Return a copy that ranks `movies` instead of the catalogue, using the same profiles and factors."""
        return replace(self, content=replace(self.content, catalogue=movies))

    def narrowed_to(self, users: DataFrame) -> "Recommender":
        """Return a copy prefiltered to a small, materialized set of `users`.

        Their recommendations are unchanged, but other users' data is not shuffled.
        """
        user_ids = users.select("user_id")
        content = replace(
            self.content, profiles=prefilter(self.content.profiles, user_ids)
        )
        factors = self.factors and self.factors.narrowed_to(user_ids)
        rated, content_rated = (
            None if pairs is None else prefilter(pairs, user_ids)
            for pairs in (self.rated, self.content_rated)
        )
        return replace(
            self,
            content=content,
            rated=rated,
            factors=factors,
            content_rated=content_rated,
        )

    def save(self, snapshot: Snapshot) -> "Recommender":
        """Write all model artifacts to the snapshot being published and return the reloaded recommender."""
        if self.factors:
            self.factors.save(snapshot)
        extra_tables = (
            {} if self.content_rated is None else {"content_rated": self.content_rated}
        )
        snapshot.write_all(**vars(self.content), rated=self.rated, **extra_tables)
        snapshot.notes |= {
            "blend_weights": [self.cf_weight, self.cb_weight],
            "separate_histories": list(extra_tables),
        }
        return Recommender.load(snapshot)

    @classmethod
    def load(cls, snapshot: Snapshot, need_factors: bool = False) -> "Recommender":
        """Load a saved recommender, including the snapshot's factor model if present.

        Raises `IncompleteModelError` if any required artifact is missing or corrupt.
        """
        content_tables = ["catalogue", "profiles", "popularity"]
        extra_tables = snapshot.notes.get("separate_histories", [])
        require_complete_model(
            snapshot, [*content_tables, "rated", *extra_tables], ["blend_weights"]
        )
        content = ContentModel(*map(snapshot.read, content_tables))
        histories = map(snapshot.read, extra_tables)
        factors = (
            FactorModel.load(snapshot)
            if need_factors or "factor_model" in snapshot.notes
            else None
        )
        return cls(
            content,
            snapshot.read("rated"),
            factors,
            *snapshot.notes["blend_weights"],
            *histories,
        )


def validate_list_arguments(n: int, methods: Sequence[str]) -> None:
    if n < 1:
        raise ValueError(f"a list holds at least one movie, not {n}")
    if unknown := set(methods) - set(METHODS):
        raise ValueError(f"unknown method {sorted(unknown)}; choose from {METHODS}")


def _top_entries(model: str, length: Column) -> Column:
    """Return the first `length` entries of a model's ranking. Content uses the `shelf` fallback where it is set."""
    top_entries = F.slice(model, 1, least(length, size(model)).cast("int"))
    if model == "collaborative":
        return top_entries
    return coalesce(
        plain_list(F.filter("shelf", lambda entry: entry["place"] <= length)),
        top_entries,
    )


def plain_list(entries: str | Column) -> Column:
    """Project each array element to a `(movie_id, score)` struct."""
    return transform(
        entries,
        lambda entry: struct(
            *(entry[name].alias(name) for name in ("movie_id", "score"))
        ),
    )
