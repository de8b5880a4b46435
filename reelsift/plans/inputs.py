"""Accessors for the input tables and models that most jobs read from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsift.defaults import SPLIT_SEED, TEST_FRACTION
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models.factors import FactorModel
from reelsift.models.recommender import Recommender
from reelsift.operators.candidates import candidate_lists
from reelsift.operators.cleaning import build_catalogue, clean_ratings
from reelsift.operators.joins import prefilter
from reelsift.operators.splitting import TrainTestSplit, split_train_test
from reelsift.sources.store import Store, Snapshot
from reelsift.sources.tables import read_table
from reelsift.sources.workspace import materialize

# The model in `user_factors` and `movie_factors` is produced by an external system, which determines these values.
STORED_MODEL_MEAN = 3.5
STORED_MODEL_FACTORS = 16


@dataclass(frozen=True)
class Inputs:
    """Job inputs read from `data_dir`. A model published in `model_dir` overrides the one stored in `data_dir`."""

    spark: SparkSession
    data_dir: str
    model_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def ratings(self, of_users: DataFrame | None = None) -> DataFrame:
        """Return the cleaned ratings without materializing them. Users not in `of_users` may be filtered out."""
        raw_ratings = self.table("ratings")
        if of_users is not None:
            raw_ratings = prefilter(raw_ratings, of_users.select("user_id").distinct())
        return clean_ratings(raw_ratings).select(*RATING_KEY_COLUMNS, "rating")

    def stored_ratings(self) -> DataFrame:
        """Return the cleaned ratings, materialized for jobs that read them more than once."""
        return materialize(self.ratings())

    def split(
        self, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
    ) -> TrainTestSplit:
        """Split the cleaned ratings into training and test sets."""
        return split_train_test(self.ratings(), test_fraction, seed)

    def catalogue(self) -> DataFrame:
        return build_catalogue(self.table("movies"))

    def user_ids(self) -> DataFrame:
        return self.table("users").select("user_id")

    def stored_model(self) -> FactorModel:
        if self.model_dir:
            return FactorModel.load(self._published())
        user_factors = self.table("user_factors")
        movie_factors = self.table("movie_factors")
        return FactorModel(
            STORED_MODEL_MEAN, STORED_MODEL_FACTORS, user_factors, movie_factors
        )

    def content_recommender(self) -> Recommender:
        if self.model_dir:
            return Recommender.load(self._published())
        return Recommender.of(self.stored_ratings(), self.catalogue())

    def recommender(self, ratings: DataFrame | None = None) -> Recommender:
        """Return a recommender with both the factor model and the content model.

        If `model_dir` is set, it must contain both models in full. Otherwise, the stored factor model is
        combined with a content model fitted on `ratings`, which defaults to all cleaned ratings.
        """
        if self.model_dir:
            return Recommender.load(self._published(), need_factors=True)
        history = self.stored_ratings() if ratings is None else ratings
        return Recommender.of(history, self.catalogue(), self.stored_model())

    def collaborative_recommender(self) -> Recommender:
        """Return a recommender for collaborative filtering only.

        If `model_dir` contains only factors, each user's rated movies are read from the `ratings` table.
        """
        if self.model_dir and "blend_weights" in self._published().notes:
            return self.recommender()
        return Recommender.of(self.ratings(), self.catalogue(), self.stored_model())

    def requests(self, kind: str, *columns: str) -> DataFrame:
        """Return the deduplicated requests of one `kind` with the given `columns`. Retries are exact duplicates."""
        return (
            self.table("requests")
            .filter(col("kind") == kind)
            .select("request_id", *columns)
            .distinct()
        )

    def candidate_lists(self) -> DataFrame:
        return candidate_lists(self.table("candidate_scores"))

    def _published(self) -> Snapshot:
        return Store(self.spark, str(self.model_dir)).latest()
