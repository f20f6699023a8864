"""Gradient descent for the package's models."""

import numpy as np


class Adam:
    """Adam optimizer that updates a flat array of weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step, changing each weight by about ``learning_rate``."""
        self.steps += 1
        # The epsilons keep the moving averages of unused weights from decaying into slow denormals.
        self._mean += (1 - self._momentum) * (gradient - self._mean) + 1e-20
        self._square += (1 - self._memory) * (
            gradient * gradient - self._square
        ) + 1e-14
        learning_rate *= (1 - self._memory**self.steps) ** 0.5 / (
            1 - self._momentum**self.steps
        )
        self._weights -= learning_rate * self._mean / np.sqrt(self._square)
