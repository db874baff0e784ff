"""Logistic regression on soft labels, for a sparse matrix that fits in memory."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.features], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features, self.values * vector[self.rows], self.shape[1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    matrix: SparseRows,
    targets: np.ndarray,
    init_weights: np.ndarray,
    ridge: float,
    max_iter: int = 30,
) -> np.ndarray:
    """Fit weights that minimise cross-entropy plus ``ridge / 2`` times their squared distance from ``init_weights``."""

    def loss(weights: np.ndarray) -> float:
        margins = matrix.times(weights)
        return (np.logaddexp(0, margins) - targets * margins).sum() + ridge / 2 * (
            (weights - init_weights) ** 2
        ).sum()

    weights = init_weights
    for _ in range(max_iter):
        predicted = sigmoid(matrix.times(weights))
        gradient = matrix.transposed_times(predicted - targets) + ridge * (
            weights - init_weights
        )
        if np.abs(gradient).max() < 1e-4:
            break
        variance = predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda vector: matrix.transposed_times(variance * matrix.times(vector))
            + ridge * vector,
            gradient,
        )
        weights = min(
            (weights - step / 2**num_halvings for num_halvings in range(8)), key=loss
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, max_iter: int = 50
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for the Newton step using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(max_iter):
        residual_sq_norm = residual @ residual
        product = matvec(direction)
        if residual_sq_norm < 1e-6 * (rhs @ rhs):
            break
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return solution
