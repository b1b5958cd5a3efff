"""Logistic regression on a small, sparse feature matrix from a bounded training sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using a Jacobi (diagonal) preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    sq_norm = residual @ direction
    tolerance = sq_norm / 100
    while sq_norm > tolerance:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights on the ``train_mask`` rows using Newton's method.

    Each weight has a zero-mean Gaussian prior with its standard deviation given by ``prior_stds``.
    Raises ``RuntimeError`` if the fit does not converge.
    """
    scaled = replace(features, values=features.values * prior_stds[features.columns])
    squared = replace(scaled, values=scaled.values**2)

    def compute_loss(weights: np.ndarray) -> float:
        logits = scaled.times(weights)
        return (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(scaled.times(weights))
        gradient = scaled.transposed_times(train_mask * (probs - labels)) + weights
        curvature = train_mask * probs * (1 - probs)
        step = _conjugate_gradients(
            lambda vector: scaled.transposed_times(curvature * scaled.times(vector))
            + vector,
            gradient,
            squared.transposed_times(curvature) + 1,
        )
        if step @ gradient < _TOLERANCE:
            return weights * prior_stds
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise RuntimeError(f"logistic regression did not converge in {_MAX_STEPS} steps")
