"""Sparse multinomial logistic regression using follow-the-regularised-leader, with calibration."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with elastic net regularisation.

    The state per feature and class is ``z``, the sum of gradients minus the proximal terms, and
    ``n``, the sum of squared gradients. A weight stays exactly 0 until ``|z|`` exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state``, which stacks ``z`` and ``n``, in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the temperature that minimises log loss on held-out ``logits`` (Guo et al., 2017).

    The loss is convex in the inverse temperature, so bisection on its gradient finds the minimum.
    Label smoothing, weighted as one example, stops perfect predictions from driving it to 0.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
