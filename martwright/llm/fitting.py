"""Logistic regression and calibration on bounded samples with soft (probability) labels."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_DESCENT_STEPS = 200
_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """Platt scaling: maps a classifier's margin to the probability it is correct (Platt, 1999)."""

    slope: float
    intercept: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + exp(-self.slope * margin - self.intercept))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out margins. Label smoothing keeps it finite on separable data."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(hessian, design.T @ (predicted - targets))
    return Calibration(*weights.tolist())


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    width: int,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit `width` weights and an intercept on a sparse matrix using accelerated gradient descent."""
    n_samples = len(targets)
    weights = lookahead = np.zeros(width + 1)
    if not n_samples:
        return weights
    rows = rows.astype(np.intp)
    columns = columns.astype(np.intp)
    values = values.astype(float)
    step_size = 1 / ((1 + values @ values / n_samples) / 4 + l2_penalty)
    for iteration in range(_DESCENT_STEPS):
        margins = (
            np.bincount(rows, values * lookahead[columns], n_samples) + lookahead[-1]
        )
        errors = (sigmoid(margins) - targets) / n_samples
        gradient = (
            np.bincount(columns, values * errors[rows], width)
            + l2_penalty * lookahead[:-1]
        )
        updated = lookahead - step_size * np.append(gradient, errors.sum())
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights
