"""Logistic regression on a small table of counts aggregated by Spark."""

import numpy as np

_NEWTON_STEPS = 50
_MAX_STEP_SIZE = 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the fitted weights and log loss, given targets in [0, 1] and an L2 penalty per weight."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + l2_penalties * weights
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.diag(l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    logits = features @ weights
    return weights, float(counts @ (np.logaddexp(0, logits) - targets * logits))
