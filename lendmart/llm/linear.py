"""Logistic regression on a bounded sample that fits in memory."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights for the columns of ``rows`` and, last, the bias, by Newton's method. Labels
    may be probabilities. ``ridge`` keeps weights small; the bias is free."""
    x = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.full(rows.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None].astype(x.dtype)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
