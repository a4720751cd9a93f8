"""Turn raw classifier outputs into probabilities with a small logistic regression."""

from __future__ import annotations

import numpy as np


class Calibration:
    """Logistic regression on a few standardised inputs, fitted by Newton steps."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30):
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-9
        x, self.weights = self._design(inputs), np.zeros(inputs.shape[1] + 1)
        ridge = penalty * np.eye(len(self.weights))
        ridge[-1, -1] = 1e-6
        for _ in range(steps):
            p = self._sigmoid(x @ self.weights)
            curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
            self.weights += np.linalg.solve(curve, x.T @ (labels - p) - ridge @ self.weights)

    def _design(self, inputs: np.ndarray) -> np.ndarray:
        return np.column_stack([(inputs - self.mean) / self.scale, np.ones(len(inputs))])

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._design(inputs) @ self.weights)
