"""Jobs that fit and evaluate the bias-only model, the baseline for the factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelsift.defaults import NUM_FOLDS
from reelsift.functions.ratings import assign_fold
from reelsift.models.bias import fit_biases, predict_out_of_fold
from reelsift.models.evaluation import errors_per_fold, held_out_errors
from reelsift.models.joint_bias import fit_joint_biases
from reelsift.operators import metrics
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import get_output_store
from reelsift.sources.workspace import materialize


def fit_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the global mean, damped movie biases and then damped user biases, and publish the model."""
    model = fit_biases(Inputs(spark, data_dir).stored_ratings())
    with get_output_store(spark, output_dir, "bias-model").publish() as version:
        return model.save(version).parameters().drop("factors")


def fit_biases_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases jointly, to separate a user's rating tendency from a movie's quality."""
    parameters = fit_joint_biases(Inputs(spark, data_dir).stored_ratings()).parameters()
    return parameters.select(
        "side", "id", "n_ratings", (col("global_mean") + col("bias")).alias("baseline")
    )


def errors_by_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's held-out errors, grouped by whether the user and movie were seen in training."""
    train, test = Inputs(spark, data_dir).split()
    errors = metrics.compute_error_metrics(
        fit_biases(train).predict(test), "user_known", "movie_known"
    )
    return held_out_errors(errors, trained=lit(not train.isEmpty()))


def cross_validate_bias_model(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Cross-validate the bias model and return RMSE and MAE per fold."""
    ratings = materialize(
        Inputs(spark, data_dir).ratings().withColumn("fold", assign_fold(folds))
    )
    return errors_per_fold(predict_out_of_fold(ratings, folds), folds, ratings.count())
