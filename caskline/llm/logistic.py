"""Logistic regression for a bounded sample with a small number of features."""

import numpy as np

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_MAX_STEP_SIZE = 2.0


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit one coefficient per column of ``features`` by Newton's method, with L2 regularization towards ``prior``."""
    coefficients = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities)
            - _RIDGE_PENALTY * (coefficients - prior),
        )
        coefficients += step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
    return coefficients
