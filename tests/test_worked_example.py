"""Tests on a dataset small enough to compute the expected results by hand."""

from dataclasses import replace
from math import sqrt

import pytest
from pyspark.sql.functions import lit
from reelsift.models.factors import FactorModel
from reelsift.models.reasons import EXPLANATION_TEMPLATES, explain_blend
from reelsift.models.recommender import Recommender
from reelsift.models.similarity import find_all_similar_movies
from reelsift.models.training import TrainingSettings
from reelsift.operators import metrics
from reelsift.plans import describe
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import create_temp_snapshot
from tests.datasets import movie, write_tables
from tests.support import collect_sorted_rows

MOVIES = [
    movie(1, "A", "Action", "Comedy"),
    movie(2, "B", "Action"),
    movie(3, "C", "Comedy", "Drama"),
    movie(4, "D", "Drama"),
    movie(5, "E", "Action", "Comedy"),
    movie(6, "F"),
]
RATINGS = [
    (1, 1, 1, 2.0, 900),
    (2, 1, 1, 5.0, 100),
    (3, 1, 2, 4.0, 110),
    (4, 2, 1, 4.0, 120),
    (5, 2, 3, 5.0, 130),
    (6, 2, 4, 4.0, 140),
    (7, 3, 1, 2.0, 150),
    (8, 3, 4, 3.0, 160),
    (9, 3, 2, 4.0, 170),
    (10, 3, 2, 9.0, 180),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), {"movies": MOVIES, "ratings": RATINGS}
    )


@pytest.fixture(scope="module")
def recommender(spark, example):
    inputs = Inputs(spark, example)
    movie_biases = [(3, 1.0, []), (4, 0.0, []), (5, 0.5, []), (6, -1.0, [])]
    movie_factors_df = spark.createDataFrame(
        movie_biases, "movie_id bigint, bias double, factors array<float>"
    )
    factor_model = FactorModel(3.5, 0, inputs.table("user_factors"), movie_factors_df)
    return Recommender.of(inputs.stored_ratings(), inputs.catalogue(), factor_model)


def get_user_recommendations(spark, recommender, user_id, score, **kwargs):
    user_df = spark.range(user_id, user_id + 1).toDF("user_id")
    ranked_rows = collect_sorted_rows(
        recommender.recommend(user_df, **kwargs), "rank", "movie_id", score
    )
    return [
        (movie_id, pytest.approx(value, abs=1e-6)) for _, movie_id, value in ranked_rows
    ]


def test_dataset_statistics(spark, example):
    (row,) = collect_sorted_rows(describe.dataset_statistics(spark, example))
    assert row == pytest.approx((3, 4, 7, 27 / 7, sqrt(8 / 7), 5 / 12, 7 / 3, 7 / 4))


def test_content_recommendations_are_padded_with_zero_score_movies(spark, recommender):
    expected = [(5, 3 / sqrt(10)), (3, 1 / sqrt(10)), (4, 0), (6, 0)]
    assert (
        get_user_recommendations(
            spark, recommender, 1, "content_score", method="content"
        )
        == expected
    )


def test_user_without_likes_falls_back_to_popular_movies_even_if_rated(
    spark, recommender
):
    expected = [(1, 11 / 15), (4, 0.7), (3, 1.0), (2, 0.8)]
    assert (
        get_user_recommendations(
            spark, recommender, 3, "content_score", method="content"
        )
        == expected
    )


def test_hybrid_scores(spark, recommender):
    assert get_user_recommendations(spark, recommender, 1, "hybrid_score", n=2) == [
        (5, 0.7 * 0.75 + 0.3),
        (3, 0.7 + 0.3 / 3),
    ]


def test_similar_movies(recommender):
    similar_df = find_all_similar_movies(recommender.content.catalogue, 10).filter(
        "movie_id = 1"
    )
    expected = [(1, 5, 1.0), (2, 2, 0.707106781), (3, 3, 0.5), (4, 4, 0.0), (5, 6, 0.0)]
    assert (
        collect_sorted_rows(similar_df, "rank", "other_id", "similarity_score")
        == expected
    )


def test_explanations(spark, recommender):
    pairs_df = spark.createDataFrame(
        [(1, 4), (2, 5), (2, 99), (3, 1)], "user_id bigint, movie_id bigint"
    )
    assert collect_sorted_rows(
        recommender.explain(pairs_df),
        "user_id",
        "movie_id",
        "explanation",
        "predicted_rating",
        "error",
    ) == [
        (1, 4, "Recommended because you like  movies", 3.5, None),
        (2, 5, "Recommended because you like Comedy, Action movies", 4.0, None),
        (2, 99, None, 3.5, "Movie not found"),
        (3, 1, None, 3.5, "User profile not found"),
    ]


def test_error_metrics(spark):
    ratings_df = spark.createDataFrame([(5.0,), (4.0,), (2.0,)], "rating double")
    predictions_df = ratings_df.withColumn("predicted_rating", lit(4.0))
    assert collect_sorted_rows(metrics.compute_error_metrics(predictions_df)) == [
        (3, pytest.approx(sqrt(5 / 3)), 1.0)
    ]


@pytest.mark.parametrize(
    "k, precision, recall",
    [(0, 0.0, 0.0), (1, 0.0, 0.0), (2, 0.5, 0.5), (10, 0.1, 0.5)],
)
def test_precision_divides_by_k_even_for_a_shorter_list(spark, k, precision, recall):
    recommendations_df = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 3), (1, 3, 4)],
        "user_id bigint, rank bigint, movie_id bigint",
    )
    relevant_df = spark.createDataFrame(
        [(1, 3), (1, 6)], "user_id bigint, movie_id bigint"
    )
    metrics_df = metrics.precision_recall_per_list(recommendations_df, relevant_df, k)
    assert collect_sorted_rows(metrics_df, "precision_at_k", "recall_at_k") == [
        (precision, recall)
    ]


@pytest.mark.parametrize("arguments", [{"method": "trending"}, {"n": 0}])
def test_invalid_arguments_are_rejected(spark, recommender, arguments):
    with pytest.raises(ValueError):
        recommender.recommend(spark.range(1).toDF("user_id"), **arguments)


def test_hybrid_method_requires_factor_model(spark, recommender):
    with pytest.raises(ValueError, match="no factor model"):
        replace(recommender, factors=None).recommend(spark.range(1).toDF("user_id"))


def test_hybrid_weights_need_not_sum_to_one(spark, recommender):
    reweighted_recommender = replace(recommender, cf_weight=1.0, cb_weight=0.5)
    expected = [(5, 1.5 / 2.000001 + 0.5), (3, 2 / 2.000001 + 0.5 / 3)]
    assert (
        get_user_recommendations(spark, reweighted_recommender, 1, "hybrid_score", n=2)
        == expected
    )


def test_hybrid_explanation_uses_largest_score_contribution(spark, recommender):
    users_df = spark.createDataFrame([(1,), (3,)], "user_id bigint")
    explanations_df = explain_blend(
        replace(recommender, cf_weight=0.45, cb_weight=0.55), users_df, 2
    )
    assert collect_sorted_rows(
        explanations_df, "user_id", "rank", "title", "reason", "explanation"
    ) == [
        (1, 1, "E", "genre", "Recommended because you like Action, Comedy movies"),
        (1, 2, "C", "collaborative", EXPLANATION_TEMPLATES["collaborative"]),
        (3, 1, "C", "popular", EXPLANATION_TEMPLATES["popular"]),
        (3, 2, "B", "collaborative", EXPLANATION_TEMPLATES["collaborative"]),
    ]


def test_training_accepts_weights_threshold_and_separate_content_ratings(
    spark, example
):
    inputs = Inputs(spark, example)
    settings = TrainingSettings(n_factors=2, passes=1)
    ratings_df = inputs.stored_ratings()
    model = Recommender.train(
        ratings_df.filter("user_id = 3"),
        inputs.catalogue(),
        create_temp_snapshot(spark),
        settings,
        (0.2, 0.8),
        5.0,
        ratings_df,
    )
    assert (model.cf_weight, model.cb_weight, model.factors.mean) == (0.2, 0.8, 2.5)
    assert collect_sorted_rows(model.content.profiles, "user_id", "n_liked") == [
        (1, 1),
        (2, 1),
    ]
