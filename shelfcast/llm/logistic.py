"""Logistic regression on a small dense table of features, by Newton's method."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Weights over standardised features; the last weight is the intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        """The log odds; a feature counts as no further than five deviations from its mean."""
        return np.clip((x - self.mean) / self.scale, -5, 5) @ self.weights[:-1] + self.weights[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x), -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15) -> Logistic:
    """The fit with a squared penalty of ``ridge`` on the weights but not on the intercept.

    One more row of either class at the features' mean keeps the intercept finite
    where a class is missing; without any rows every probability is one half.
    """
    x = np.asarray(x, float)
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    scale = x.std(axis=0) if len(x) else np.ones(x.shape[1])
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    z, y = np.vstack((z, np.eye(z.shape[1])[[-1, -1]])), np.append(np.asarray(y, float), (0.0, 1.0))
    penalty, w = np.append(np.full(x.shape[1], ridge), 1e-6), np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -35, 35)))
        slope = z.T @ (y - p) - penalty * w
        curve = (z * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w = w + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, w)
