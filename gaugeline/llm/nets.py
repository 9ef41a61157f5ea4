"""Shared parts of the small numpy networks."""

from __future__ import annotations

import numpy as np


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adam steps over a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate / (1 - 0.9 ** self.steps)
        for k, g in slopes.items():
            m, s = self.mean[k], self.square[k]
            change = g - m
            change *= 0.1
            m += change
            change = np.multiply(g, g, out=change)
            change -= s
            change *= 0.01
            s += change
            root = s / (1 - 0.99 ** self.steps)
            np.sqrt(root, out=root)
            root += 1e-6
            self.weights[k] -= np.divide(scale * m, root, out=root)
