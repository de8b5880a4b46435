"""Tests that top-N ranking over a sharded catalogue is exact and scores far fewer pairs than a cross join."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.kernels.probing import ClusteredIndex
from reelsift.kernels.ranking import MovieIndex
from reelsift.models.factors import FactorModel
from reelsift.operators import top_movies
from reelsift.operators.top_movies import ListSpec, rank_movies

N_FACTORS, SHARD_SIZE, MEAN = 4, 150, 3.0


def weights(rng: np.random.Generator, n: int) -> np.ndarray:
    """Generate biases and factors with widely varying norms, quantized so that sums are exact and ties occur."""
    return (
        np.round(rng.normal(0, 0.4, (n, 1 + N_FACTORS)) * rng.random((n, 1)) * 64) / 64
    )


def count_scored_pairs(spark, n_users: int, n_movies: int) -> int:
    """Check the ranking against brute force and return the number of user-movie pairs scored.

    Only a tenth of the generated movies have non-zero weights.
    """
    rng = np.random.default_rng(0)
    user_weights = weights(rng, n_users)
    movie_weights = weights(rng, n_movies) * (np.arange(n_movies) % 10 == 0)[:, None]
    is_rated = rng.random((n_users, n_movies)) < 10 / n_movies
    # Edge cases: users with clipped predictions, and users who rated all top-scoring movies, nearly all movies, or all.
    user_weights[0, 0], user_weights[1, 0], user_weights[2, 0] = 9, -9, 1.75
    is_rated[3, :400], is_rated[3, ::10], is_rated[4, :-3], is_rated[5] = (
        True,
        True,
        True,
        True,
    )

    def make_factors_df(entity: str, matrix: np.ndarray):
        columns = {
            f"{entity}_id": np.arange(len(matrix)),
            "bias": matrix[:, 0],
            "factors": list(matrix[:, 1:]),
        }
        return spark.createDataFrame(pa.table(columns))

    model = FactorModel(
        MEAN,
        N_FACTORS,
        make_factors_df("user", user_weights),
        make_factors_df("movie", movie_weights),
    )
    n_scored = spark.sparkContext.accumulator(0)
    score = model.scoring().score
    instrumented_scoring = replace(
        model.scoring(),
        score=lambda queries, candidates: n_scored.add(len(queries) * len(candidates))
        or score(queries, candidates),
    )
    spec = ListSpec(
        instrumented_scoring,
        lit(10),
        spark.createDataFrame(pa.table(list(is_rated.nonzero()), RATING_KEY_COLUMNS)),
    )
    ranked_df = rank_movies(
        model.side("user"), ["user_id"], model.side("movie"), {"best": spec}
    )

    scores = np.clip(
        MEAN
        + user_weights[:, :1]
        + movie_weights[:, 0]
        + user_weights[:, 1:] @ movie_weights[:, 1:].T,
        1,
        5,
    )
    order = np.argsort(-scores, axis=1, kind="stable")
    expected_ids = [
        order[user][~is_rated[user, order[user]]][:10] for user in range(n_users)
    ]
    assert sorted(ranked_df.collect()) == [
        (user, list(zip(movie_ids, scores[user, movie_ids])))
        for user, movie_ids in enumerate(expected_ids)
    ]
    return n_scored.value


def test_scored_pairs_scale_near_linearly_as_users_and_movies_grow(spark, monkeypatch):
    monkeypatch.setattr(top_movies, "MAX_SHARD_BYTES", SHARD_SIZE * 8 * (N_FACTORS + 4))
    monkeypatch.setattr(top_movies, "ASKERS_PER_BLOCK", 50)
    small_count = count_scored_pairs(spark, 300, 3000)
    large_count = count_scored_pairs(spark, 1200, 12_000)
    print(f"{small_count} and {large_count} scored pairs")
    assert large_count < 6 * small_count and large_count < 1200 * 12_000 / 30


def test_completed_list_vectors_are_dropped_before_materializing_next_list(
    spark, monkeypatch
):
    monkeypatch.setattr(top_movies, "MAX_SHARD_BYTES", 400)
    users_df, movies_df = (
        spark.range(8).selectExpr(
            f"id AS {key}", "id / 8 AS bias", "array(float(id / 8)) AS factors"
        )
        for key in RATING_KEY_COLUMNS
    )
    model = FactorModel(MEAN, 1, users_df, movies_df)
    specs = {name: ListSpec(model.scoring(), lit(2)) for name in ("early", "late")}
    with mock.patch.object(
        top_movies, "materialize", wraps=top_movies.materialize
    ) as materialize_spy:
        rows = rank_movies(
            model.side("user"), ["user_id"], model.side("movie"), specs
        ).collect()
    assert len(rows) == 8 and all(
        len(row.early) == 2 and row.early == row.late for row in rows
    )
    assert "early_vector" not in materialize_spy.call_args.args[0].columns


@pytest.mark.parametrize(
    ("n_movies", "most_work"), [(0, 1), (1, 3), (45, 2), (20_000, 0.25)]
)
def test_clustered_index_reaches_recall_within_scoring_budget(n_movies, most_work):
    rng, pair_counts = np.random.default_rng(0), []
    user_vectors, movie_vectors = (
        pa.array(list(rng.normal(0, 1, (n, 8))), pa.list_(pa.float64()))
        for n in (2000, n_movies)
    )
    excluded = pa.array(
        [range(min(user % 4, n_movies)) for user in range(2000)], pa.list_(pa.int64())
    )

    def count_and_score(queries, candidates):
        pair_counts.append(len(queries) * len(candidates))
        return queries @ candidates.T

    index_args = (pa.array(np.arange(n_movies)), movie_vectors, 8, count_and_score)
    query_args = (user_vectors, pa.array([10] * 2000), excluded)
    approx_results = (
        ClusteredIndex(*index_args, recall=0.95).best(*query_args).to_pylist()
    )
    assert sum(pair_counts) <= most_work * 2000 * n_movies
    exact_results = MovieIndex(*index_args).best(*query_args).to_pylist()
    n_hits = 0
    for approx, exact in zip(approx_results, exact_results, strict=True):
        approx_ids = {entry["movie_id"] for entry in approx}
        assert len(approx_ids) == len(exact) and approx == sorted(
            approx, key=lambda entry: -entry["score"]
        )
        n_hits += sum(entry["movie_id"] in approx_ids for entry in exact)
    assert n_hits >= 0.93 * sum(map(len, exact_results))
