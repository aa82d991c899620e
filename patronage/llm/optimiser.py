"""Gradient-based optimiser for models trained in NumPy."""

import math

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        # Add an epsilon so the moments of zero-gradient weights do not decay into subnormal floats, which are slow.
        gradient = gradient + 1e-12
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-6)
