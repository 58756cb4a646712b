"""Logistic regression using Newton's method, for sparse training data that fits in one task."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Stop when the next step would reduce the loss by less than this fraction.
TOLERANCE = 1e-4
# Relative residual tolerance for the conjugate gradient solve in each Newton step.
STEP_PRECISION = 0.1


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def fit(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the weighted log loss plus a per-feature L2 penalty."""
    features_t = features.transposed()
    squared_t = features_t._replace(values=features.values**2)

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * features.times(weights)
        return sample_weights @ np.logaddexp(0, -margins) + penalties @ weights**2 / 2

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return (
            features_t.times(hessian_weights * features.times(direction))
            + penalties * direction
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = (1 + np.tanh(features.times(weights) / 2)) / 2
        gradient = (
            features_t.times(sample_weights * (probabilities - labels))
            + penalties * weights
        )
        hessian_weights = sample_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            apply_hessian, squared_t.times(hessian_weights) + penalties, gradient
        )
        current_loss = loss(weights)
        if step @ gradient <= TOLERANCE * current_loss:
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _solve_conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > STEP_PRECISION**2 * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
