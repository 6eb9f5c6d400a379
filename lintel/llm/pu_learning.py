"""Logistic regression from positive and unlabelled examples, using the non-negative risk estimator of Kiryo et al.
("Positive-unlabeled learning with non-negative risk estimator", 2017).

Unlabelled text is a mixture of both classes. The negative-class risk is therefore the risk of classifying all of it as
negative, minus the class prior times the risk of classifying the positives as negative. Overfitting the positives can
push this estimate below zero, which is impossible for a true risk. In that case, training takes a gradient ascent step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.2, 0.9, 0.99


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at the indices ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row of the original matrix."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_risk_gradients(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the loss gradient for each logit. The ``positive`` and ``unlabelled`` sample weights each sum to 1."""
    pos_weights = prior * positive
    neg_weights = unlabelled - prior * positive
    probs = sigmoid(logits)
    if (neg_weights * np.logaddexp(0, logits)).sum() < 0:
        return -neg_weights * probs
    return pos_weights * (probs - 1) + neg_weights * probs


def fit(
    features: SparseMatrix,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
    num_steps: int = 300,
) -> np.ndarray:
    """Fit the weights with full-batch Adam. Weights with a positive L1 penalty are constrained to be non-negative."""
    weights = initial_weights.copy()
    avg = np.zeros_like(initial_weights)
    avg_sq = np.zeros_like(initial_weights)
    lower_bounds = np.where(l1_penalties > 0, 0, -np.inf)
    for step in range(1, num_steps + 1):
        logit_gradients = compute_risk_gradients(
            features.times(weights), positive, unlabelled, prior
        )
        gradient = features.transposed_times(logit_gradients) + l1_penalties
        avg += (1 - _MEAN_DECAY) * (gradient - avg)
        avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - avg_sq)
        direction = (
            avg
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(avg_sq / (1 - _SQUARE_DECAY**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - _RATE * (1 - step / num_steps) * direction, lower_bounds
        )
    return weights
