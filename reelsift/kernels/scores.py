"""Functions that score a matrix of query vectors against a matrix of movie vectors."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np

Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
Numbers = TypeVar("Numbers")

# Scores are compared at nine decimal places, so that floating-point error never breaks a tie.
SCORE_SCALE = 1e9

# Added to the score range to avoid division by zero, so a list of equal scores scales to 0.
_RANGE_EPSILON = 1e-6


def min_max_scale(score: Numbers, min_score: Numbers, max_score: Numbers) -> Numbers:
    """Scale one list's scores to 0..1, mapping the minimum to 0. Accepts arrays or Spark columns."""
    return (score - min_score) / (max_score - min_score + _RANGE_EPSILON)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round non-negative scores half up to nine decimal places, in place."""
    scores *= SCORE_SCALE
    scores += 0.5
    return np.divide(np.floor(scores, out=scores), SCORE_SCALE, out=scores)


def clipped_products(
    askers: np.ndarray, movies: np.ndarray, low: float, high: float
) -> np.ndarray:
    scores = askers @ movies.T
    return np.clip(scores, low, high, out=scores)


def rounded_products(
    askers: np.ndarray, movies: np.ndarray, low: float, high: float
) -> np.ndarray:
    return round_scores(clipped_products(askers, movies, low, high))


def rounded_cosines(askers: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Return cosine similarities of integer vectors (0 for a zero vector). Exact dot products preserve ties."""
    scores = askers @ movies.T
    scores *= _inverse_norms(movies)
    scores *= _inverse_norms(askers)[:, None]
    return round_scores(scores)


def _inverse_norms(vectors: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))
