"""Collaborative filtering model: predicts the global mean plus two biases and the dot product of two factor vectors."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, concat, lit, sqrt

from reelsift.defaults import MAX_RATING, MIN_RATING
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.functions.scores import clip, dot_product
from reelsift.kernels.ridge import RidgeSpec
from reelsift.kernels.scores import clipped_products, rounded_products
from reelsift.models.saved import require_complete_model
from reelsift.operators.joins import lookup_join, double_lookup_join, prefilter
from reelsift.operators.least_squares import fit_side
from reelsift.operators.shelves import ScoreBound, make_bound_terms
from reelsift.operators.top_movies import Scoring
from reelsift.sources.store import Snapshot

# Fallback global mean for a model fitted on no ratings.
MID_RATING = (MIN_RATING + MAX_RATING) / 2

FOLD_IN_REGULARISATION = 0.02

# Size of a broadcast row, excluding its factors.
_ROW_OVERHEAD_BYTES = 64


def center_ratings(ratings: DataFrame, mean: float) -> DataFrame:
    """Convert ratings to the solver's input schema: 64-bit ids and a `deviation` from the mean."""
    id_cols = (col(name).cast("bigint") for name in RATING_KEY_COLUMNS)
    return ratings.select(*id_cols, (col("rating") - mean).alias("deviation"))


@dataclass(frozen=True)
class FactorModel:
    """`users` and `movies` have one row per id, with a `bias` and a `factors` array of length `n_factors`.

    With no factors this is the bias-only baseline.
    """

    mean: float
    n_factors: int
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating`, `user_known` and `movie_known` to user-movie pairs.

        An unknown or null id contributes neither its bias nor the dot product, so the prediction is never null.
        """
        row_bytes = _ROW_OVERHEAD_BYTES + 4 * self.n_factors
        joined = double_lookup_join(
            pairs,
            self.side("user"),
            "user_id",
            self.side("movie"),
            "movie_id",
            row_bytes,
        )
        product = dot_product("user_factors", "movie_factors", self.n_factors)
        prediction = (
            self.mean
            + _coalesce_zero("user_bias")
            + _coalesce_zero("movie_bias")
            + _coalesce_zero(product)
        )
        return joined.select(
            *pairs.columns,
            clip(prediction, MIN_RATING, MAX_RATING).alias("predicted_rating"),
            col("user_bias").isNotNull().alias("user_known"),
            col("movie_bias").isNotNull().alias("movie_known"),
        )

    def narrowed_to(self, df: DataFrame) -> "FactorModel":
        """Prefilter the model to the users in materialised `df`, keeping their predictions without shuffling the rest."""
        id_type = self.users.schema["user_id"].dataType
        return replace(
            self,
            users=prefilter(self.users, df.select(col("user_id").try_cast(id_type))),
        )

    def side(self, name: str) -> DataFrame:
        """Return the "user" or "movie" table with columns `<name>_id`, `<name>_bias` and `<name>_factors`."""
        table = self.users if name == "user" else self.movies
        return table.selectExpr(
            f"{name}_id", f"bias AS {name}_bias", f"factors AS {name}_factors"
        )

    def scoring(self) -> Scoring:
        """Express the prediction as a single dot product, over rows left-joined to both `side` tables.

        Without factors, many movie biases differ only by floating-point noise, so predictions are rounded.
        """
        zeros = array_repeat(lit(0.0), self.n_factors)
        user_baseline = self.mean + _coalesce_zero("user_bias")
        movie_bias = _coalesce_zero("movie_bias")

        def factors_or_zeros(side: str) -> Column:
            return coalesce(col(f"{side}_factors").cast("array<double>"), zeros)

        def norm(side: str) -> Column:
            return sqrt(
                _coalesce_zero(
                    dot_product(f"{side}_factors", f"{side}_factors", self.n_factors)
                )
            )

        return Scoring(
            asker_vector=concat(
                array(user_baseline, lit(1.0)), factors_or_zeros("user")
            ),
            movie_vector=concat(array(lit(1.0), movie_bias), factors_or_zeros("movie")),
            width=self.n_factors + 2,
            score=partial(
                clipped_products if self.n_factors else rounded_products,
                low=MIN_RATING,
                high=MAX_RATING,
            ),
            ceiling=ScoreBound(
                make_bound_terms(user_baseline, norm("user")),
                make_bound_terms(movie_bias, norm("movie")),
                MIN_RATING,
                MAX_RATING,
            ),
        )

    def fold_in(
        self,
        ratings: DataFrame,
        key: str,
        regularisation: float = FOLD_IN_REGULARISATION,
    ) -> DataFrame:
        """Fit a bias and double-precision factors for each `user_id` or `movie_id` in `ratings` that the model lacks.

        The other side is held fixed.
        """
        target_side, fixed_side = (
            (self.users, self.movies) if key == "user_id" else (self.movies, self.users)
        )
        unmatched_ratings = lookup_join(
            center_ratings(ratings, self.mean),
            target_side.select(key),
            key,
            "left_anti",
        )
        return fit_side(
            unmatched_ratings,
            key,
            fixed_side,
            RidgeSpec(self.n_factors, regularisation, dtype=np.float64),
        )

    def parameters(self) -> DataFrame:
        """Union both sides of a fitted model into one table: `side`, `id`, `n_ratings`, `global_mean`, `bias`, `factors`."""

        def select_parameters(table: DataFrame, name: str) -> DataFrame:
            side = lit(name).alias("side")
            mean = lit(self.mean).alias("global_mean")
            return table.select(
                side,
                col(f"{name}_id").alias("id"),
                "n_ratings",
                mean,
                "bias",
                "factors",
            )

        return select_parameters(self.users, "user").unionByName(
            select_parameters(self.movies, "movie")
        )

    def save(self, snapshot: Snapshot) -> "FactorModel":
        """Write the model to a snapshot being published and return the saved copy."""
        snapshot.write_all(user_factors=self.users, movie_factors=self.movies)
        snapshot.notes["factor_model"] = {
            "mean": self.mean,
            "n_factors": self.n_factors,
        }
        return FactorModel.load(snapshot)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FactorModel":
        """Load the saved model, raising `IncompleteModelError` if any part is missing."""
        require_complete_model(
            snapshot, ["user_factors", "movie_factors"], ["factor_model"]
        )
        users = snapshot.read("user_factors")
        movies = snapshot.read("movie_factors")
        return cls(users=users, movies=movies, **snapshot.notes["factor_model"])


def _coalesce_zero(column: str | Column) -> Column:
    return coalesce(column, lit(0.0))
