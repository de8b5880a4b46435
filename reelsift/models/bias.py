"""Bias-only baseline model: a rating is predicted as the global mean plus a movie bias and a user bias.

Biases are damped towards 0 as in Koren, "Factor in the Neighbors" (2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from reelsift.defaults import NUM_FOLDS, MAX_RATING, MIN_RATING
from reelsift.functions.scores import clip
from reelsift.models.factors import MID_RATING, FactorModel
from reelsift.operators.joins import lookup_join
from reelsift.sources.workspace import materialize

# Pseudo-count: each bias is estimated as if its id had this many extra ratings with zero deviation.
DAMPING = 10.0


@dataclass(frozen=True)
class MovieTotals:
    """A materialised `table` of `n_ratings` and rating `total` per movie, plus global statistics derived from it."""

    table: DataFrame
    n_movies: int
    n_ratings: int
    mean: float

    @classmethod
    def of(cls, ratings: DataFrame) -> "MovieTotals":
        table = materialize(ratings.groupBy("movie_id").agg(*_count_and_sum_aggs()))
        n_movies, n_ratings, total = table.agg(
            F.count("*"), F.sum("n_ratings"), F.sum("total")
        ).first()
        return cls(
            table,
            n_movies,
            n_ratings or 0,
            total / n_ratings if n_ratings else MID_RATING,
        )

    def biases(self, damping: float) -> DataFrame:
        """Return each movie's damped mean deviation from the global mean."""
        bias = _damped_mean(
            col("total") - col("n_ratings") * self.mean, col("n_ratings"), damping
        )
        return self.table.select("movie_id", "n_ratings", bias.alias("bias"))


def fit_biases(ratings: DataFrame, damping: float = DAMPING) -> FactorModel:
    """Fit movie biases, then user biases on the residuals. `ratings` is scanned twice, so materialise it first."""
    totals = MovieTotals.of(ratings)
    return fit_user_biases(ratings, totals.mean, totals.biases(damping), damping)


def fit_user_biases(
    ratings: DataFrame, mean: float, movies: DataFrame, damping: float
) -> FactorModel:
    """Fit user biases with the given movie biases held fixed, and return the combined model."""
    users = (
        lookup_join(ratings, movies.select("movie_id", "bias"), "movie_id", "inner")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum(col("rating") - mean - col("bias")).alias("total"),
        )
        .select(
            "user_id",
            "n_ratings",
            _damped_mean(col("total"), col("n_ratings"), damping).alias("bias"),
        )
    )
    empty_factors = array().cast("array<float>")
    return FactorModel(
        mean,
        0,
        users.withColumn("factors", empty_factors),
        movies.withColumn("factors", empty_factors),
    )


def predict_out_of_fold(
    ratings: DataFrame, n_folds: int = NUM_FOLDS, damping: float = DAMPING
) -> DataFrame:
    """Add a `predicted_rating` to each rating, from the model fitted on every fold except its own `fold`.

    Each id has an array with one bias per held-out fold, so the materialised `ratings` are scanned
    three times in total rather than three times per model.
    """
    movie_fold_totals = materialize(
        ratings.groupBy("movie_id", "fold").agg(*_count_and_sum_aggs())
    )

    def sum_excluding_fold(fold: int, value_sql: str) -> str:
        return f"sum(if(fold = {fold}, 0, {value_sql}))"

    def aggregate_biases(deviation_template: str, count_sql: str) -> Column:
        """Aggregate the damped mean deviation excluding each fold. `{0}` in the template is the fold number."""
        bias_exprs = (
            f"{sum_excluding_fold(fold, deviation_template.format(fold))} / ({sum_excluding_fold(fold, count_sql)} + {damping}d)"
            for fold in range(n_folds)
        )
        return expr(f"array({', '.join(bias_exprs)})")

    mean_exprs = (
        f"try_divide({sum_excluding_fold(fold, 'total')}, {sum_excluding_fold(fold, 'n_ratings')})"
        for fold in range(n_folds)
    )
    means = lit(
        [
            mean or MID_RATING
            for mean in movie_fold_totals.selectExpr(*mean_exprs).first()
        ]
    )

    movie_biases = aggregate_biases(
        "total - n_ratings * means[{0}]", "n_ratings"
    ).alias("movie_biases")
    movies = (
        movie_fold_totals.withColumn("means", means)
        .groupBy("movie_id")
        .agg(movie_biases)
    )
    with_movie_biases = lookup_join(ratings, movies, "movie_id", "inner").withColumn(
        "means", means
    )
    users = with_movie_biases.groupBy("user_id").agg(
        aggregate_biases("rating - means[{0}] - movie_biases[{0}]", "1").alias(
            "user_biases"
        )
    )

    partial_predictions = with_movie_biases.selectExpr(
        *ratings.columns, "means[int(fold)] + movie_biases[int(fold)] AS without_user"
    )
    with_user_biases = lookup_join(partial_predictions, users, "user_id", "inner")
    prediction = expr("without_user + user_biases[int(fold)]")
    return with_user_biases.select(
        *ratings.columns,
        clip(prediction, MIN_RATING, MAX_RATING).alias("predicted_rating"),
    )


def _count_and_sum_aggs() -> list[Column]:
    return [F.count("*").alias("n_ratings"), F.sum("rating").alias("total")]


def _damped_mean(total: Column, count: Column, damping: float) -> Column:
    return total / (count + damping)
