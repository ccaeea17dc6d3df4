"""Logistic regression with FTRL-Proximal (follow-the-regularised-leader; McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(n))``.

    The state holds two accumulators per feature, named as in the paper: ``z``, the sum of gradients
    minus the proximal terms, and ``n``, the sum of squared gradients. Weights are derived from them
    in closed form and are exactly zero while ``abs(z) <= l1``.
    """

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``state`` (rows ``z`` and ``n``) from one example with distinct ``features``."""
        z, n = state[0, features], state[1, features]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        proximal = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        state[0, features], state[1, features] = z + gradient - proximal, new_n
