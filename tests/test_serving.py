"""Tests that a saved model is self-contained for serving and that incomplete models are rejected."""

import shutil
from pathlib import Path

import pytest

from reelsift.models.saved import IncompleteModelError
from reelsift.models.training import TrainingSettings
from reelsift.plans import recommend, recommend_sql, serve, serve_sql
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import Store
from tests.datasets import movie, make_synthetic_ratings, write_tables
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def saved_model(spark, odd_data, tmp_path_factory) -> str:
    with Store(spark, str(tmp_path_factory.mktemp("model"))).publish() as snapshot:
        Inputs(spark, odd_data).recommender().save(snapshot)
    return snapshot.root


def test_copied_model_serves_all_request_types_without_ratings_log(
    spark, odd_data, saved_model, tmp_path
):
    shutil.copy(f"{odd_data}/requests.parquet", tmp_path)
    copy_dir = shutil.copytree(saved_model, tmp_path / "copy")
    serve.serve_from_trained_model(
        spark, str(tmp_path), str(tmp_path / "out"), str(copy_dir)
    )
    assert_matches_sql(
        Store(spark, str(tmp_path / "out")).latest().read("answers"),
        serve_sql.ALL_RESPONSES,
        odd_data,
    )


@pytest.mark.parametrize(
    "table",
    ["user_factors", "movie_factors", "catalogue", "profiles", "popularity", "rated"],
)
def test_rejects_model_with_missing_file(spark, odd_data, saved_model, tmp_path, table):
    missing_file = next(Path(saved_model, table).glob("*/part-*")).name
    copy_dir = shutil.copytree(
        saved_model, tmp_path / "copy", ignore=shutil.ignore_patterns(missing_file)
    )
    with pytest.raises(IncompleteModelError, match=f"damaged: {table}$"):
        serve.serve_from_trained_model(spark, odd_data, model_dir=str(copy_dir))


def test_factor_only_model_supports_only_collaborative_recommendations(
    spark, odd_data, tmp_path
):
    with pytest.raises(IncompleteModelError):
        serve.serve_from_trained_model(spark, odd_data, model_dir=str(tmp_path))
    with Store(spark, str(tmp_path)).publish() as snapshot:
        Inputs(spark, odd_data).stored_model().save(snapshot)
    for job in (
        serve.serve_from_trained_model,
        serve.explain_requests,
        recommend.recommend_hybrid,
    ):
        with pytest.raises(IncompleteModelError, match="profiles"):
            job(spark, odd_data, model_dir=str(tmp_path))
    recommendations_df = recommend.recommend_collaborative(
        spark, odd_data, model_dir=str(tmp_path)
    )
    assert_matches_sql(
        recommendations_df, recommend_sql.COLLABORATIVE_RECOMMENDATIONS, odd_data
    )


def test_predicted_ratings_are_consistent_across_request_types(spark, tmp_path):
    user_id, movie_ids = 5 << 33, range(-199, 3)
    requests = [("recommend", user_id, None, 150, "collaborative")]
    requests += [
        (kind, user_id, movie_id, None, None)
        for kind in ("predict", "explain")
        for movie_id in movie_ids
    ]
    tables = {
        "ratings": make_synthetic_ratings(),
        "movies": [movie(movie_id, "A title", "Drama") for movie_id in movie_ids],
        "requests": [
            (request_id, *request, None) for request_id, request in enumerate(requests)
        ],
    }
    settings = TrainingSettings(n_factors=40, passes=1)
    responses_df = serve.serve_from_trained_model(
        spark, write_tables(tmp_path, tables), settings=settings
    )
    recommend_row, *other_rows = sorted(responses_df.collect())
    predictions = {
        (row.kind, requests[row.request_id][2]): row.predicted_rating
        for row in other_rows
    }
    assert len(recommend_row.scores) > 100 and recommend_row.scores == [
        predictions["predict", movie_id] for movie_id in recommend_row.movie_ids
    ]
    assert all(
        predictions["explain", movie_id] == round(predictions["predict", movie_id], 2)
        for movie_id in movie_ids
    )
