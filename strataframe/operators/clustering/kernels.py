"""NumPy k-means routines that operate on a single batch or a bounded sample of points.

Points are stored feature-major, with shape (num_features, num_points). Centres have shape
(k, num_features).
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column indices of the per-cluster statistics from `tally`. Weighted feature sums start at SUMS.
WEIGHT, INERTIA, MOVED, SUMS = range(4)

_MAX_SAMPLE_ITERATIONS = 100


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to `centre`."""
    offsets = points - centre[:, None]
    offsets *= offsets
    return offsets.sum(axis=0)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties use the lowest index."""
    labels = np.zeros(points.shape[1], dtype=np.intp)
    min_distances = squared_distances(points, centres[0])
    for label in range(1, len(centres)):
        distances = squared_distances(points, centres[label])
        np.maximum(labels, (distances < min_distances) * label, out=labels)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def tally(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    prev_centres: np.ndarray | None = None,
) -> np.ndarray:
    """Compute per-cluster statistics for one k-means iteration. They are additive across batches.

    `MOVED` is the total weight of the points that `prev_centres` assigned to a different cluster.
    """
    labels, distances = nearest(points, centres)
    reassigned = (
        0.0 if prev_centres is None else labels != nearest(points, prev_centres)[0]
    )
    terms = [1.0, distances, reassigned, *points]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def cluster_means(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute cluster means from `tally` statistics. Empty clusters keep their current centre."""
    weights = stats[:, [WEIGHT]]
    return np.divide(stats[:, SUMS:], weights, out=centres.copy(), where=weights > 0)


def starting_centres(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int
) -> np.ndarray:
    """Return the sorted centres of the lowest-inertia of `restarts` k-means runs on a sample.

    If the sample has at most `k` distinct points, return those points.
    """
    order = np.lexsort(points[::-1])
    points, weights = np.ascontiguousarray(points[:, order]), weights[order]
    distinct_mask = np.r_[True, (np.diff(points) != 0).any(axis=0)]
    if distinct_mask.sum() <= k:
        return points[:, distinct_mask].T
    rng = np.random.default_rng([seed, k])
    initial_centres = [
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(restarts)
    ]
    runs = [_run_lloyd(points, weights, centres) for centres in initial_centres]
    return sort_centres(min(runs, key=lambda run: run[1])[0])


def sort_centres(centres: np.ndarray) -> np.ndarray:
    """Sort centres lexicographically by their feature values."""
    return centres[np.lexsort(centres.T[::-1])]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng
) -> np.ndarray:
    """Select initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[:, centre_indices[0]])
    while len(centre_indices) < k:
        costs = weights * min_distances
        candidates = rng.choice(len(weights), 2 + int(np.log(k)), p=costs / costs.sum())
        candidate_distances = [
            np.minimum(min_distances, squared_distances(points, points[:, c]))
            for c in candidates
        ]
        best_index = np.argmin(
            [(weights * distances).sum() for distances in candidate_distances]
        )
        centre_indices.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
    return points[:, centre_indices].T


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    for _ in range(_MAX_SAMPLE_ITERATIONS):
        stats = tally(points, weights, centres)
        centres, prev_centres = cluster_means(stats, centres), centres
        if np.array_equal(centres, prev_centres):
            break
    return centres, stats[:, INERTIA].sum()
