"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: a 1D table per feature and a 2D table per selected feature
pair. Cyclic gradient boosting fits shallow trees to one term at a time and accumulates them into
its table. Scoring a row only requires binning it and summing the table entries, and each term can
be interpreted independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from strataframe.llm.arrays import sigmoid

FEATURE_BINS = 256
PAIR_BINS = 32
MAX_LEAVES = 3

# Added to each leaf's Hessian sum to shrink updates for leaves with little data.
L2_PENALTY = 1.0


@dataclass
class Term:
    """A lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term. `edges` holds the bin edges of all model features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            edges.searchsorted(X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def sums(self, cell_indices: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian sums per cell, stacked along the last axis."""
        histograms = [
            np.bincount(cell_indices, weights, self.table.size) for weights in grad_hess
        ]
        return np.stack(histograms, axis=-1).reshape(*self.table.shape, 2)


@dataclass
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus a sum of lookup-table terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 80,
        pairs: int = 6,
        learning_rate: float = 0.05,
    ) -> AdditiveModel:
        """Fit all main effects, then the pairwise interactions with the highest residual gain.

        If either class is absent, return an intercept-only model of the smoothed positive rate.
        """
        num_positives = labels.sum()
        model = cls(
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), []
        )
        if not 0 < num_positives < len(labels):
            return model
        features = range(X.shape[1])
        fine_edges = [_compute_bin_edges(values, FEATURE_BINS) for values in X.T]
        main_effects = [Term.empty((feature,), fine_edges) for feature in features]
        model._boost(main_effects, X, labels, num_rounds, learning_rate)

        coarse_edges = [_compute_bin_edges(values, PAIR_BINS) for values in X.T]
        grad_hess = _compute_gradients_and_hessians(model.log_odds(X), labels)
        interactions = [
            Term.empty(pair, coarse_edges) for pair in combinations(features, 2)
        ]
        interactions.sort(
            key=lambda term: -_fit_interaction_tree(
                term.sums(term.cells(X), grad_hess)
            )[0]
        )
        model._boost(interactions[:pairs], X, labels, num_rounds, learning_rate)
        return model

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        logits = np.full(len(X), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(X)]
        return logits

    def _boost(
        self,
        terms: list[Term],
        X: np.ndarray,
        labels: np.ndarray,
        num_rounds: int,
        learning_rate: float,
    ) -> None:
        log_odds = self.log_odds(X)
        indices_per_term = [term.cells(X) for term in terms]
        for _ in range(num_rounds):
            for term, cell_indices in zip(terms, indices_per_term):
                histogram = term.sums(
                    cell_indices, _compute_gradients_and_hessians(log_odds, labels)
                )
                update = learning_rate * (
                    _fit_univariate_tree(histogram)
                    if term.table.ndim == 1
                    else _fit_interaction_tree(histogram)[1]
                )
                term.table += update
                log_odds += update.ravel()[cell_indices]
        self.terms += terms


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(unique_values.searchsorted(quantiles), len(unique_values) - 2)
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    probs = sigmoid(log_odds)
    return np.stack([labels - probs, probs * (1 - probs)])


def _newton_step(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[..., 0] / (grad_hess_sums[..., 1] + L2_PENALTY)


def _split_gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[..., 0] * _newton_step(grad_hess_sums)


def _fit_univariate_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a greedy single-feature tree of up to `MAX_LEAVES` leaves; return each bin's Newton step."""
    prefix_sums = np.vstack([[0, 0], histogram.cumsum(axis=0)])
    leaf_bounds, splits = np.array([0, len(histogram)]), np.arange(len(histogram))
    for _ in range(MAX_LEAVES - 1):
        leaf_indices = leaf_bounds.searchsorted(splits, side="right")
        start_sums = prefix_sums[leaf_bounds[leaf_indices - 1]]
        end_sums = prefix_sums[leaf_bounds[leaf_indices]]
        gains = (
            _split_gain(prefix_sums[splits] - start_sums)
            + _split_gain(end_sums - prefix_sums[splits])
            - _split_gain(end_sums - start_sums)
        )
        leaf_bounds = np.union1d(leaf_bounds, gains.argmax())
    leaf_values = [
        _newton_step(prefix_sums[end] - prefix_sums[start])
        for start, end in pairwise(leaf_bounds)
    ]
    return np.repeat(leaf_values, np.diff(leaf_bounds))


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature; return its gain and each cell's Newton step."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )
    gains = _split_gain(quadrants).sum(axis=0)
    best_row, best_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return (
        gains[best_row, best_col],
        _newton_step(quadrants[:, best_row, best_col])[
            2 * (rows > best_row) + (cols > best_col)
        ],
    )
