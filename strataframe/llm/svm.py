"""A linear support vector machine for a few hundred features, with Platt scaling."""

from __future__ import annotations

import numpy as np

from strataframe.llm.arrays import sigmoid


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising `|w|^2 + cost * squared hinge loss` for labels 1 and -1.

    Uses Newton's method in the primal (Chapelle, 2007): each iteration solves a ridge regression on
    the samples inside the margin, then halves the step until the objective no longer increases.
    """
    features = np.column_stack([features, np.ones(len(features))])

    def objective(weights: np.ndarray) -> float:
        hinge_loss = (1 - labels * (features @ weights)).clip(min=0)
        return weights @ weights + cost * hinge_loss @ hinge_loss

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        inside_margin = labels * (features @ weights) < 1
        support_vectors = features[inside_margin]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, labels[inside_margin] @ support_vectors) - weights
        )
        while np.abs(step).max() > 1e-6 and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    return weights[:-1], float(weights[-1])


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using Platt's smoothed targets."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    l2_penalty = 1e-2
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, (targets - probs) @ features - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
