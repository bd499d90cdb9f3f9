"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

Unlabelled examples are positive with a known class prior. The negative-class risk is estimated as
the loss of classifying all unlabelled examples as negative, minus the prior times the same loss on
the positives. A true risk is non-negative, so a negative estimate indicates overfitting, and the
optimizer takes a gradient ascent step on that term instead (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).
"""

from typing import NamedTuple

import numpy as np

STEPS = 300
LEARNING_RATE = 0.05

# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's margin. The last weight is the bias."""
        products = self.values * weights[self.columns]
        margins = np.bincount(self.rows, products, self.shape[0]) + weights[-1]
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss of classifying all rows as negative, and its gradient."""
        scores = self.scores(weights)
        slopes = scores * (1 - scores) / len(scores)
        weight_gradient = np.bincount(
            self.columns, self.values * slopes[self.rows], self.shape[1]
        )
        return scores.mean(), np.append(weight_gradient, slopes.sum())


def fit(
    positives: SparseRows, unlabelled: SparseRows, prior: float, penalty: float
) -> np.ndarray:
    """Fit with Adam and an L2 ``penalty``. Return non-negative feature weights, then the bias."""
    weights = np.zeros(positives.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        gradient = risk_gradient(positives, unlabelled, prior, weights)
        gradient[:-1] += penalty * weights[:-1]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-12
        weights -= LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / scale
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def risk_gradient(
    positives: SparseRows, unlabelled: SparseRows, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the PU risk.

    If the estimated negative-class risk is below zero, return that term's negated gradient instead.
    """
    positive_loss, positive_gradient = positives.mean_score(weights)
    unlabelled_loss, unlabelled_gradient = unlabelled.mean_score(weights)
    negative_gradient = unlabelled_gradient - prior * positive_gradient
    if unlabelled_loss - prior * positive_loss < 0:
        return -negative_gradient
    return negative_gradient - prior * positive_gradient
