"""Activation functions and optimization helpers shared by the models."""

import math

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margins, 80)))


def tanh(values: np.ndarray) -> np.ndarray:
    """Compute the hyperbolic tangent, twice as fast as ``np.tanh``."""
    return 2 / (1 + np.exp(np.minimum(-2 * values, 80))) - 1


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, finite even if one or both classes are absent."""
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The epsilons keep moments from decaying into slow subnormal floats under zero gradients.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-14 - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._parameters -= learning_rate * self._mean / np.sqrt(self._square)
