"""Logistic regression on small dense feature tables, by Newton's method."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, targets: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights, the intercept last, for targets between 0 and 1.  The squared
    weights are penalised, the intercept isn't."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - targets) + ridge * weights
        curvature = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features @ weights[:-1] + weights[-1])
