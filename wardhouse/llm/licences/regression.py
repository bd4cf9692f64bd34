"""Sparse multinomial logistic regression on a bounded set of examples.

Each example is a list of feature indices. The weight matrix has one column per class, one row per
feature, and a final row of intercepts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np


class SparseDataset:
    """Labelled examples stored as a sparse binary feature matrix."""

    def __init__(
        self, rows: Sequence[Sequence[int]], labels: Sequence[int], num_features: int
    ):
        self.labels = np.array(labels)
        self.height = num_features + 1
        self._columns = np.concatenate([[*row, num_features] for row in rows])
        self._rows = np.repeat(np.arange(len(rows)), [len(row) + 1 for row in rows])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self._rows, w[self._columns]) for w in weights.T]
        ).T

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the weights."""
        errors = softmax(self.logits(weights))
        errors[np.arange(len(errors)), self.labels] -= 1
        error_sums = [
            np.bincount(self._columns, e[self._rows], self.height) for e in errors.T
        ]
        return np.array(error_sums).T / len(errors)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    dataset: SparseDataset,
    num_classes: int,
    l1_penalty: float = 2e-5,
    num_steps: int = 150,
) -> np.ndarray:
    """Fit weights by minimising the L1-regularised log loss with proximal AdaGrad."""
    weights = np.zeros((dataset.height, num_classes))
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(num_steps):
        gradient = dataset.gradient(weights)
        squared_gradient_sum += gradient**2
        learning_rates = squared_gradient_sum**-0.5
        weights -= learning_rates * gradient
        shrinkage = l1_penalty * learning_rates[:-1]
        weights[:-1] -= np.clip(weights[:-1], -shrinkage, shrinkage)
    return weights


def calibrate(weights: np.ndarray, holdout: SparseDataset) -> np.ndarray:
    """Return weights with the temperature and class 0 intercept tuned to minimise holdout log loss."""
    logits = holdout.logits(weights)
    first_class_mask = np.eye(weights.shape[1])[0]

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(params[0] * logits + params[1] * first_class_mask)
        return -np.log(
            probabilities[np.arange(len(logits)), holdout.labels] + 1e-12
        ).mean()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_loss
    )
    calibrated = scale * weights
    calibrated[-1] += shift * first_class_mask
    return calibrated
