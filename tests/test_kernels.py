"""Tests that compare the NumPy kernels with naive reference implementations."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.kernels import ridge
from reelsift.kernels.blending import blend_pools
from reelsift.kernels.ranking import MovieIndex
from reelsift.kernels.scores import clipped_products, rounded_cosines

IDS = st.integers(-5, 30) | st.sampled_from([-(2**63), 2**63 - 1])
VECTORS = st.lists(st.integers(0, 2), min_size=3, max_size=3)
VECTOR_TYPE = pa.list_(pa.int64())
POOL_TYPE = pa.list_(pa.struct([("movie_id", pa.int64()), ("score", pa.float64())]))

hypothesis_settings = settings(deadline=None, max_examples=200, database=None)


@hypothesis_settings
@given(
    movies=st.dictionaries(IDS, VECTORS),
    queries=st.lists(
        st.tuples(
            st.none() | VECTORS, st.integers(0, 12) | st.just(2**40), st.lists(IDS)
        ),
        max_size=6,
    ),
    score=st.sampled_from([rounded_cosines, partial(clipped_products, low=1, high=5)]),
)
def test_top_n_movies_match_full_sort(movies, queries, score):
    index = MovieIndex(
        pa.chunked_array([list(movies)], pa.int64()),
        pa.array(movies.values(), VECTOR_TYPE),
        3,
        score,
    )
    results = index.best(
        pa.array([vector for vector, _, _ in queries], VECTOR_TYPE),
        pa.array([top_n for _, top_n, _ in queries], pa.int64()),
        pa.array(
            [
                [movie for movie in rated if movie in movies] or None
                for _, _, rated in queries
            ],
            VECTOR_TYPE,
        ),
    )
    for (vector, top_n, rated), actual in zip(
        queries, results.to_pylist(), strict=True
    ):
        candidates = (
            [] if vector is None else [movie for movie in movies if movie not in rated]
        )
        scored = [
            (score(np.array([vector], float), np.array([movies[m]], float)).item(), m)
            for m in candidates
        ]
        expected = sorted(scored, key=lambda entry: (-entry[0], entry[1]))[:top_n]
        assert [(entry["score"], entry["movie_id"]) for entry in actual] == expected


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.dictionaries(IDS, st.integers(-3, 3))] * 2, st.integers(0, 8)),
        max_size=5,
    )
)
def test_blend_matches_weighted_sum_of_min_max_scaled_scores(rows):
    def min_max_scale(pool, movie):
        min_score = min(pool.values(), default=0)
        max_score = max(pool.values(), default=0)
        return (pool.get(movie, min_score) - min_score) / (max_score - min_score + 1e-6)

    pools = [
        pa.array([list(row[pool_index].items()) for row in rows], POOL_TYPE)
        for pool_index in (0, 1)
    ]
    weights = [pa.array([weight] * len(rows), pa.float64()) for weight in (0.7, 0.3)]
    blended = blend_pools(
        *pools, pa.array([row[2] for row in rows], pa.int32()), *weights
    )
    for (first_pool, second_pool, top_n), actual in zip(
        rows, blended.to_pylist(), strict=True
    ):
        scores = {
            m: round(
                0.7 * min_max_scale(first_pool, m)
                + 0.3 * min_max_scale(second_pool, m),
                9,
            )
            for m in first_pool | second_pool
        }
        top_ids = sorted(scores, key=lambda movie: (-scores[movie], movie))[:top_n]
        expected = [
            (m, min_max_scale(first_pool, m), min_max_scale(second_pool, m), scores[m])
            for m in top_ids
        ]
        assert [tuple(entry.values()) for entry in actual] == expected


def make_random_ratings(counts, n_factors):
    rng = np.random.default_rng(0)
    ids = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    samples = rng.normal(size=(len(ids), n_factors + 2))
    return pa.table(
        {
            "id": ids,
            "deviation": samples[:, 0],
            "bias": samples[:, 1],
            "factors": samples[:, 2:].tolist(),
        }
    )


@pytest.mark.parametrize("bias_penalty", [None, 3.0])
@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_ridge_solution_is_independent_of_batch_size(bias_penalty, batch_size):
    counts = [1, 2, 4, 5, 7, 8, 9, 300, 1]
    spec = ridge.RidgeSpec(6, 0.05, bias_penalty, np.float64)
    ratings = make_random_ratings(counts, spec.n_factors)
    terms = pa.Table.from_batches(
        ridge.build_terms_from_joined(ratings.to_batches(batch_size), spec)
    ).sort_by("id")
    solutions = pa.Table.from_batches(
        ridge.solve_terms(terms.to_batches(batch_size), spec)
    )

    assert solutions["n_ratings"].to_pylist() == counts
    for entity_id, weights in enumerate(ridge.to_weight_matrix(solutions, spec)):
        entity_ratings = ratings.filter(ratings["id"].to_numpy() == entity_id)
        features = np.column_stack(
            [np.ones(len(entity_ratings)), entity_ratings["factors"].to_pylist()]
        )
        targets = (
            entity_ratings["deviation"].to_numpy() - entity_ratings["bias"].to_numpy()
        )
        penalties = np.diag(
            [bias_penalty or 0.05 * len(entity_ratings)]
            + [0.05 * len(entity_ratings)] * spec.n_factors
        )
        np.testing.assert_allclose(
            weights,
            np.linalg.solve(features.T @ features + penalties, features.T @ targets),
        )


def test_hot_key_term_size_does_not_grow_with_rating_count():
    spec = ridge.RidgeSpec(6, 0.05)

    def measure_term_bytes(n_ratings):
        (terms,) = ridge.build_terms_from_joined(
            make_random_ratings([n_ratings], spec.n_factors).to_batches(), spec
        )
        return terms.nbytes

    assert measure_term_bytes(100_000) == measure_term_bytes(10)
