"""Joint least-squares estimation of user and movie biases.

Given the movie biases, the user biases have a closed-form solution. Eliminating them leaves a linear
system `S x = b` over movies only. Conjugate gradient solves it in about ten scans of the ratings,
compared with fifty or more for alternating updates. Vectors are DataFrames with one row per movie.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from reelsift.models.bias import DAMPING, MovieTotals, fit_user_biases
from reelsift.models.factors import FactorModel
from reelsift.operators.joins import lookup_join
from reelsift.operators.sizing import task_count
from reelsift.sources.workspace import cached, materialize

# Users with more ratings than this are salted across multiple tasks to limit skew.
RATINGS_PER_PIECE = 100_000


def fit_joint_biases(
    ratings: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    max_iterations: int = 200,
) -> FactorModel:
    """Fit biases to materialized `ratings`, minimising squared error with an L2 penalty of `damping`.

    Every bias is guaranteed to be within `tolerance` of its optimal value.
    """
    totals = MovieTotals.of(ratings)
    user_stats = ratings.groupBy("user_id").agg(
        count("*").alias("n_rated"),
        F.sum(col("rating") - totals.mean).alias("user_total"),
    )
    user_weight = 1 / (col("n_rated") + damping)
    edges = lookup_join(ratings, user_stats, "user_id", "inner").select(
        "user_id",
        pmod(xxhash64("movie_id"), ceil(col("n_rated") / RATINGS_PER_PIECE)).alias(
            "piece"
        ),
        "movie_id",
        user_weight.alias("share"),
        (col("rating") - totals.mean - col("user_total") * user_weight).alias("error"),
    )
    edges = edges.repartition(
        task_count(ratings), "user_id", "piece"
    ).sortWithinPartitions("user_id", "piece")
    with cached(edges):
        system = edges.groupBy("movie_id").agg(
            count("*").alias("n_ratings"),
            F.sum("error").alias("residual"),
            (count("*") + damping - F.sum("share")).alias("diagonal"),
            (damping * (1 + F.sum("share"))).alias("row_sum"),
        )
        users_are_whole = edges.agg(F.max("piece")).first()[0] == 0
        matvec = partial(
            _apply_schur_complement,
            edges,
            damping=damping,
            users_are_whole=users_are_whole,
        )
        movie_biases = _solve_conjugate_gradient(
            system, matvec, tolerance, max_iterations
        )
    return fit_user_biases(
        ratings,
        totals.mean,
        movie_biases.select("movie_id", "n_ratings", "bias"),
        damping,
    )


def _apply_schur_complement(
    edges: DataFrame, state: DataFrame, damping: float, users_are_whole: bool
) -> DataFrame:
    """Add a `product` column holding the matrix-vector product of `S` and the `direction` column.

    The user-bias term is a weighted sum of `direction` per user, subtracted from each movie they rated.
    `users_are_whole` means that no user is split across salt buckets.
    """
    salted_key = ["user_id", "piece"]
    absorbed_sum = F.sum("absorbed")
    edge_directions = lookup_join(
        edges, state.select("movie_id", "direction"), "movie_id", "inner"
    )
    weighted_edges = edge_directions.withColumn(
        "absorbed", col("direction") * col("share")
    )
    if users_are_whole:
        with_user_sums = weighted_edges.withColumn(
            "absorbed", absorbed_sum.over(Window.partitionBy(salted_key))
        )
    else:
        bucket_sums = weighted_edges.groupBy(salted_key).agg(
            absorbed_sum.alias("absorbed")
        )
        user_sums = bucket_sums.withColumn(
            "absorbed", absorbed_sum.over(Window.partitionBy("user_id"))
        )
        with_user_sums = edges.join(user_sums.hint("merge"), salted_key)
    movie_sums = with_user_sums.groupBy("movie_id").agg(absorbed_sum.alias("absorbed"))
    product = (col("n_ratings") + damping) * col("direction") - col("absorbed")
    return (
        movie_sums.join(state, "movie_id")
        .withColumn("product", product)
        .drop("absorbed")
    )


def _solve_conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the `bias` column, starting from 0 and using the `diagonal` of `S` as a Jacobi preconditioner."""
    bias, residual, direction, product, diagonal = map(
        col, ("bias", "residual", "direction", "product", "diagonal")
    )
    state = materialize(system).withColumns(
        {"bias": lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(max_iterations):
        state = materialize(matvec(state))
        # S has no positive off-diagonal entries, so max(|residual| / row_sum) bounds the error.
        (
            error_bound,
            residual_dot_direction,
            curvature,
            residual_dot_product,
            product_norm_sq,
        ) = state.agg(
            F.max(F.abs(residual) / col("row_sum")),
            F.sum(residual * direction),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if not curvature:
            return state
        alpha = residual_dot_direction / curvature
        state = state.withColumns(
            {"bias": bias + alpha * direction, "residual": residual - alpha * product}
        )
        if error_bound <= tolerance:
            return state
        beta = (alpha * product_norm_sq - residual_dot_product) / curvature
        state = state.withColumn("direction", residual / diagonal + beta * direction)
    raise RuntimeError(
        f"the biases did not come within {tolerance} of their minimum in {max_iterations} steps"
    )
