"""Platt scaling: a one-feature logistic regression from a raw value to a probability."""

from __future__ import annotations

import numpy as np


def fit_platt(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x), by Newton steps on the weighted log loss.

    The targets are smoothed by one pseudo-row per class, which keeps the slope finite
    when the classes separate.  Without rows the probability is one half everywhere.
    """
    if not len(x):
        return 0.0, 0.0
    centre, spread = float(x.mean()), float(x.std()) or 1.0
    a = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    positive, negative = float((weight * y).sum()), float((weight * (1 - y)).sum())
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    loss = lambda b: float((weight * (np.logaddexp(0, a @ b) - target * (a @ b))).sum() + ridge * b[1] ** 2 / 2)
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -35, 35)))
        gradient = a.T @ (weight * (p - target)) + [0, ridge * beta[1]]
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + np.diag([1e-9, ridge])
        step, before = np.linalg.solve(curve, gradient), loss(beta)
        while loss(beta - step) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-7:
            break
    slope = beta[1] / spread
    return float(beta[0] - slope * centre), float(slope)


def probability(x: np.ndarray, intercept: float, slope: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(intercept + slope * x, -35, 35)))
