"""Logistic regression on a small, in-memory sparse matrix."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_ITERATIONS = 600
_L1_PENALTY = 0.1
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    height: int
    width: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.row, self.value * weights[self.column], self.height)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row."""
        return np.bincount(self.column, self.value * weights[self.row], self.width)

    def subset(self, row_mask: np.ndarray) -> Self:
        """Return the rows selected by a boolean mask, reindexed from zero."""
        entries = self._entries(row_mask[self.row])
        return replace(
            entries,
            height=int(row_mask.sum()),
            row=(np.cumsum(row_mask) - 1)[entries.row],
        )

    def only_columns(self, column_mask: np.ndarray) -> Self:
        """Return a matrix of the same shape with the unselected columns zeroed out."""
        return self._entries(column_mask[self.column])

    def with_column(self, values: np.ndarray) -> Self:
        """Return the matrix with `values` appended as a new column."""
        return replace(
            self,
            width=self.width + 1,
            row=np.r_[self.row, np.arange(self.height)],
            column=np.r_[self.column, np.full(self.height, self.width)],
            value=np.r_[self.value, values],
        )

    def _entries(self, mask: np.ndarray) -> Self:
        return replace(
            self, row=self.row[mask], column=self.column[mask], value=self.value[mask]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature and an intercept in log-odds."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return 0.5 + 0.5 * np.tanh((features.times(self.weights) + self.intercept) / 2)


def fit_logistic(features: SparseMatrix, labels: np.ndarray) -> LogisticModel:
    """Minimise the log loss with an elastic-net penalty, using accelerated proximal gradient descent.

    All entries of `features` must be non-negative. With no positive labels, every predicted probability is 0.
    """
    if not labels.any():
        return LogisticModel(np.zeros(features.width), -np.inf)
    features = features.with_column(np.ones(features.height))
    # A diagonal upper bound on the Hessian keeps every step stable and gives rare features larger steps.
    step_sizes = 1 / (
        features.transposed_times(features.times(np.ones(features.width))) / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(features.width)
    for iteration in range(_ITERATIONS):
        errors = LogisticModel(lookahead, 0.0).probabilities(features) - labels
        updated = lookahead - step_sizes * (
            features.transposed_times(errors) + _L2_PENALTY * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return LogisticModel(weights[:-1], float(weights[-1]))
