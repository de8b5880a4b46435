"""L2-regularized logistic regression on a bounded sample with any number of sparse features."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 15
_MAX_GRADIENT_STEPS = 300
_TOLERANCE = 1e-12


class SparseMatrix(NamedTuple):
    """A `height` by `width` sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.width)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the coefficients with Hessian-free Newton steps, using balanced class weights."""
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])

    def hessian_vector_product(
        curvature: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )

    weights = np.zeros(features.width)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (labels - probs))
            - penalty * weights
        )
        weights += _solve_conjugate_gradient(
            partial(
                hessian_vector_product, sample_weights * (probs * (1 - probs) + 1e-4)
            ),
            gradient,
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive definite operator using the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_MAX_GRADIENT_STEPS):
        if (squared_norm := residual @ residual) <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
