"""Logistic regression on a small table of counts that Spark has aggregated from all rows."""

import numpy as np

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise L2-regularised cross-entropy using damped Newton steps. Targets must be in [0, 1]."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.lstsq(hessian, gradient)[0]
        while np.abs(step).max() > _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        weights -= step
    return weights
