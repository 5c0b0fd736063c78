"""Sparse logistic regression on a bounded sample."""

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def masked(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "SparseMatrix":
        """Return a matrix of the same shape, with zeros outside the selected rows and columns."""
        mask = row_mask[self.rows] & column_mask[self.columns]
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a matrix with ``values`` appended as the last column."""
        num_rows, num_columns = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_columns)),
            np.append(self.values, values),
            (num_rows, num_columns + 1),
        )


def sigmoid(logits):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    l1: float,
    l2: float,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Return the weights that minimize the summed log loss plus an elastic-net penalty.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with a safe step
    size per weight and adaptive restarts. A positive ``l2`` makes the loss strongly convex, which
    guarantees convergence. There is no iteration limit: fitting stops only when every component of
    the proximal gradient is within ``tolerance``.
    """
    if l2 <= 0 or l1 < 0:
        raise ValueError("l2 must be positive and l1 must not be negative")
    transposed = features.transposed()
    abs_features = features._replace(values=abs(features.values))
    curvature = (
        abs_features.transposed().dot(abs_features.dot(np.ones(features.shape[1]))) / 4
        + l2
    )
    weights = lookahead = np.zeros(features.shape[1])
    momentum_steps = 0
    while True:
        gradient = (
            transposed.dot(sigmoid(features.dot(lookahead)) - labels) + l2 * lookahead
        )
        new_weights = lookahead - gradient / curvature
        new_weights = np.sign(new_weights) * np.maximum(
            abs(new_weights) - l1 / curvature, 0
        )
        proximal_gradient = (lookahead - new_weights) * curvature
        if abs(proximal_gradient).max(initial=0) <= tolerance:
            return new_weights
        momentum_steps = (
            0 if proximal_gradient @ (new_weights - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
