"""Brute-force property checks for results with no single correct value: splits and clusterings."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd


def assert_split_sizes(splits: Iterable[str]) -> None:
    counts = Counter(splits)
    num_rows = counts.total()
    test_size = math.ceil(num_rows / 5)
    validation_size = math.ceil((num_rows - test_size) / 4)
    assert counts == Counter(
        test=test_size,
        validate=validation_size,
        train=num_rows - test_size - validation_size,
    )


def min_max_scale(points: pd.DataFrame) -> pd.DataFrame:
    return (points - points.min()) / (points.max() - points.min()).replace(0, 1)


def standardised(points: pd.DataFrame) -> pd.DataFrame:
    return (points - points.mean()) / points.std(ddof=0).replace(0, 1)


def squared_distances(points, centroids) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    points = np.asarray(points, float)
    centroids = np.asarray(centroids, float)
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_reference_kmeans(points, centroids) -> np.ndarray:
    """Run Lloyd's k-means from the given centroids until convergence or the iteration limit."""
    points, centroids = np.asarray(points, float), np.asarray(centroids, float)
    for _ in range(300):
        labels = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = [
            points[labels == i].mean(0) if i in labels else c
            for i, c in enumerate(centroids)
        ]
        if np.array_equal(new_centroids, centroids):
            break
        centroids = np.array(new_centroids)
    return centroids


def best_inertia(points, k: int) -> float:
    """Return the lowest inertia of ten k-means runs with k-means++ initialization."""
    points = np.asarray(points, float)
    rng = np.random.default_rng(1)
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    inertias = []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        inertias.append(
            squared_distances(points, run_reference_kmeans(points, centroids))
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_good_clustering(points, labels, k: int) -> None:
    """Assert that clusters are non-empty and stable, with inertia close to the best reference run."""
    points, labels = np.asarray(points, float), np.asarray(labels).astype(int)
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    distances = squared_distances(
        points, [points[labels == i].mean(axis=0) for i in range(num_clusters)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert assigned_distances.sum() <= 1.25 * best_inertia(points, k) + 1e-12
