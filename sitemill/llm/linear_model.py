"""Logistic regression over sets of hashed features, trained by FTRL-proximal.

Every coordinate has a learning rate of its own, and the L1 term keeps the
weights of features that don't matter at exactly 0, so that a model is a
small array to send to all executors.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FtrlModel:
    """A document is an array of distinct feature numbers below 2 ** bits."""

    def __init__(self, bits: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        # The last coordinate is the bias, which is not shrunk.
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def resume(self, state: np.ndarray) -> FtrlModel:
        """Go on from the rows z and n of another model's state."""
        self.z, self.n = state.copy()
        return self

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _bias(self) -> float:
        return -self.z[-1] * self.alpha / (self.beta + np.sqrt(self.n[-1]))

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 6) -> FtrlModel:
        """One update for each document and pass, in the given order."""
        for _ in range(epochs):
            for features, label in zip(documents, labels.tolist()):
                z, n = self.z[features], self.n[features]
                w, bias = self._weights(z, n), self._bias()
                error = float(sigmoid(w.sum() + bias)) - label
                root = np.sqrt(n + error * error)
                self.z[features] = z + error - (root - np.sqrt(n)) / self.alpha * w
                self.n[features] = n + error * error
                old = self.n[-1]
                self.n[-1] += error * error
                self.z[-1] += error - (np.sqrt(self.n[-1]) - np.sqrt(old)) / self.alpha * bias
        return self

    def weights(self) -> np.ndarray:
        """All weights as 32-bit floats, the bias last."""
        found = self._weights(self.z, self.n).astype(np.float32)
        found[-1] = self._bias()
        return found


def calibrate(views: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Factors of the log-odds in the columns of ``views``, and a constant,
    that turn them into probabilities: a logistic regression by Newton steps."""
    x = np.column_stack((views, np.ones(len(labels))))
    blend = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ blend)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        blend -= np.linalg.solve(curve, x.T @ (p - labels) + ridge * blend)
    return blend


def margins(weights: np.ndarray, features: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Log-odds of ``n`` documents. ``document`` tells whose each feature is;
    features that repeat in a document count once."""
    used = np.flatnonzero(weights[features])
    pairs = np.unique(document[used] * np.int64(len(weights)) + features[used])
    return np.bincount(pairs // len(weights), weights[pairs % len(weights)], n) + weights[-1]
