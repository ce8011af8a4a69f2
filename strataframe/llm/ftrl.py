"""Sparse multinomial logistic regression, trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: column indices, values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Return the row sums of `data`, which has one value per stored entry."""
        non_empty = np.diff(self.offsets) > 0
        totals = np.zeros(len(non_empty))
        totals[non_empty] = np.add.reduceat(
            data, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of `weights`, which has one row per class."""
        return np.column_stack(
            [self.sums(self.values * coef[self.columns]) for coef in weights]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    features: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    l1: float,
    l2: float,
    epochs: int = 2,
    alpha: float = 1.0,
    beta: float = 0.1,
) -> np.ndarray:
    """Fit weights of `shape` (classes, features) with elastic net penalties `l1` and `l2`.

    Each weight has its own adaptive learning rate, with scale `alpha` and smoothing term `beta`.
    It is exactly zero while the magnitude of its accumulated gradient (`z` in the paper) is at
    most `l1`.
    """
    active_columns = np.flatnonzero(np.bincount(features.columns, minlength=shape[1]))
    compact_index = np.zeros(shape[1], np.int64)
    compact_index[active_columns] = np.arange(len(active_columns))
    grad_sums = np.zeros((len(active_columns), shape[0]), np.float32)
    grad_norms = np.zeros_like(grad_sums)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (grad_sum.clip(-l1, l1) - grad_sum) / ((beta + grad_norm) / alpha + l2)

    order = np.random.default_rng(0).permutation(len(labels) * epochs) % max(
        len(labels), 1
    )
    for row in order:
        row_slice = slice(features.offsets[row], features.offsets[row + 1])
        indices = compact_index[features.columns[row_slice]]
        values = features.values[row_slice]
        grad_sum, grad_norm = grad_sums.take(indices, axis=0), grad_norms.take(
            indices, axis=0
        )
        current_weights = compute_weights(grad_sum, grad_norm)
        errors = softmax(values @ current_weights)
        errors[labels[row]] -= 1
        gradient = values[:, None] * errors
        grad_norms[indices] = new_norm = np.sqrt(
            grad_norm * grad_norm + gradient * gradient
        )
        grad_sums[indices] = (
            grad_sum + gradient - (new_norm - grad_norm) / alpha * current_weights
        )

    weights = np.zeros(shape, np.float32)
    weights[:, active_columns] = compute_weights(grad_sums, grad_norms).T
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature in [0.1, 10] that maximizes the likelihood of the labels."""
    if not len(labels):
        return 1.0
    true_logit_sum = logits[np.arange(len(labels)), labels].sum()
    low, high = 0.1, 10.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        overconfident = (softmax(logits / mid) * logits).sum() > true_logit_sum
        low, high = (mid, high) if overconfident else (low, mid)
    return mid
