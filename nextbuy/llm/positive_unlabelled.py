"""Train a linear classifier from positive and unlabelled examples only (PU learning).

Unlabelled data is a mixture of both classes, so the negative-class risk is the risk of labelling
everything negative minus the positives' contribution, weighted by the class ``prior``. A flexible
model can drive that estimate below zero by overfitting; the non-negative estimator clamps it at
zero (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_BATCH_ROWS = 1024
_LEARNING_RATE = 0.1

# Decay rates for Adam's moving averages of the gradient and squared gradient.
_MOMENTUM_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999

# Maps example indices to a feature matrix with one row per example.
FeatureFn = Callable[[np.ndarray], np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_linear(
    feature_fn: FeatureFn,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    init_weights: np.ndarray,
    l2_penalty: np.ndarray,
    n_steps: int = 600,
) -> np.ndarray:
    """Fit weights that minimise the non-negative sigmoid risk, using Adam on seeded mini-batches.

    ``positive`` and ``unlabelled`` are example indices. Weights start at ``init_weights`` and are
    regularised by ``l2_penalty`` times half their squared distance from it. All but the first are
    kept non-negative, so that an underestimated prior cannot make the model learn negative weights
    that suppress unlabelled positives.
    """
    rng = np.random.default_rng(0)

    def sample_batch(indices: np.ndarray) -> np.ndarray:
        return feature_fn(
            rng.choice(indices, min(_BATCH_ROWS, len(indices)), replace=False)
        )

    weights = init_weights.copy()
    m = np.zeros_like(init_weights)
    v = np.zeros_like(init_weights)
    for step in range(1, n_steps + 1):
        gradient = risk_gradient(
            weights, sample_batch(positive), sample_batch(unlabelled), prior
        )
        gradient += l2_penalty * (weights - init_weights)
        m += (1 - _MOMENTUM_DECAY) * (gradient - m)
        v += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - v)
        gradient_rms = np.sqrt(v / (1 - _SECOND_MOMENT_DECAY**step)) + 1e-8
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        weights -= learning_rate * m / (1 - _MOMENTUM_DECAY**step) / gradient_rms
        np.maximum(weights[1:], 0, out=weights[1:])
    return weights


def risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the risk gradient, or the negated negative-class gradient if that risk is below 0."""
    p_positive = sigmoid(positive @ weights)
    p_unlabelled = sigmoid(unlabelled @ weights)
    positive_grad = prior * (p_positive * (1 - p_positive)) @ positive / len(positive)
    unlabelled_grad = (p_unlabelled * (1 - p_unlabelled)) @ unlabelled / len(unlabelled)
    negative_grad = unlabelled_grad - positive_grad
    if p_unlabelled.mean() < prior * p_positive.mean():
        return -negative_grad
    return negative_grad - positive_grad
