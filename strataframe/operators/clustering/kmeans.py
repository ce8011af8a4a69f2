"""Distributed k-means fitting over all rows of a DataFrame.

Duplicate rows are aggregated into weighted points. Initial centres come from the best of several
runs on a small importance sample; Lloyd's algorithm then refines them over all points, with one
Spark pass per iteration. All values of k in a sweep share the same passes, so a full inertia curve
needs only a few more passes than a single model. MLlib's estimator is not used because it needs
separate passes for every k and restart, does not accept initial centres, and gives results that
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from strataframe.operators.clustering import kernels
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.clustering.points import PointCloud, point_cloud
from strataframe.operators.rows import DEFAULT_SEED
from strataframe.operators.scaling import Scaler

# A sample is unrepresentative if the ratio of full-data inertia to sample inertia exceeds this.
_MAX_INERTIA_RATIO = 1.15
_MAX_SAMPLING_ROUNDS = 4


@dataclass(frozen=True)
class KMeansSettings:
    """Initialization and convergence settings for k-means.

    Fitting stops when updating the centres to their cluster means reassigns at most a `tolerance`
    fraction of the rows, or after `max_steps` iterations.
    """

    seed: int = DEFAULT_SEED
    restarts: int = 5
    tolerance: float = 0.005
    max_steps: int = 300


@dataclass(frozen=True)
class KMeansResult:
    """A fitted model with its training row count (`rows`) and `inertia`.

    `total` is the total sum of squares, i.e. the inertia of a single centre at the mean.
    """

    model: SegmentModel
    rows: int
    total: float
    inertia: float


def fit_kmeans(
    table: DataFrame,
    scaler: Scaler,
    k: int,
    settings: KMeansSettings = KMeansSettings(),
    weight: str | None = None,
) -> SegmentModel:
    """Fit `k` centres, ignoring rows that are missing any of the scaler's features.

    `weight` optionally names a column of frequency weights.
    """
    return sweep_kmeans(table, scaler, [k], settings, weight)[k].model


def sweep_kmeans(
    table: DataFrame,
    scaler: Scaler,
    sizes: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
    weight: str | None = None,
) -> dict[int, KMeansResult]:
    """Fit one model for each k in `sizes`. Cluster IDs follow ascending centre order.

    If there are fewer than k distinct points, the centres are padded with copies of the last one,
    and the extra clusters are empty.
    """
    sizes = sorted(set(sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("Ask for at least one model, of at least one cluster")
    with point_cloud(table, scaler, settings.seed, weight) as dataset:
        if not dataset.rows:
            return dict.fromkeys(
                sizes, KMeansResult(SegmentModel(scaler, []), 0, 0.0, 0.0)
            )
        total_inertia = dataset.total_inertia()
        runs = _initialize_runs(dataset, total_inertia, sizes, settings)
        _run_until_converged(dataset, runs)

    results = {}
    for k, run in zip(sizes, runs):
        centres = kernels.sort_centres(run.centres).tolist()
        model = SegmentModel(scaler, centres + centres[-1:] * (k - len(centres)))
        results[k] = KMeansResult(model, dataset.rows, total_inertia, run.inertia)
    return results


def refit_kmeans(
    table: DataFrame, model: SegmentModel, max_steps: int = 300
) -> SegmentModel:
    """Refit from a model's centres until no row changes cluster or `max_steps` is reached.

    Cluster IDs are preserved, and the centres of empty clusters are left unchanged.
    """
    settings = KMeansSettings(tolerance=0.0, max_steps=max_steps)
    with point_cloud(table, model.scaler, settings.seed) as dataset:
        if not dataset.rows or not model.centres:
            return model
        run = _LloydRun(np.array(model.centres, dtype=float), settings)
        _run_until_converged(dataset, [run])
    return SegmentModel(model.scaler, run.centres.tolist())


@dataclass
class _LloydRun:
    """Iteration state of Lloyd's algorithm for a single model."""

    centres: np.ndarray
    settings: KMeansSettings
    spare_points: np.ndarray | None = None
    earlier: np.ndarray | None = None
    inertia: float = 0.0
    steps: int = 0
    may_step_back: bool = False
    done: bool = False

    def advance(self, stats: np.ndarray) -> None:
        """Stop the run or update its centres, given the current centres' cluster statistics."""
        total_weight, inertia, reassigned_weight = stats[:, : kernels.SUMS].sum(axis=0)
        empty_clusters = np.flatnonzero(stats[:, kernels.WEIGHT] == 0)
        should_reseed = len(empty_clusters) > 0 and self.spare_points is not None
        converged = self.steps > 0 and reassigned_weight == 0 and not should_reseed
        if converged or inertia == 0 or self.steps == self.settings.max_steps:
            self.inertia, self.done = float(inertia), True
        elif (
            self.may_step_back
            and reassigned_weight <= self.settings.tolerance * total_weight
        ):
            # Roll back: these statistics establish convergence for the previous centres.
            self.centres, self.done = self.earlier, True
        else:
            self.earlier, self.centres = self.centres, kernels.cluster_means(
                stats, self.centres
            )
            self.inertia = float(inertia)
            self.may_step_back = self.steps > 0 and not should_reseed
            self.steps += 1
            if should_reseed:
                _, distances = kernels.nearest(self.spare_points, self.centres)
                self.centres[empty_clusters[0]] = self.spare_points[
                    :, distances.argmax()
                ]


def _initialize_runs(
    dataset: PointCloud,
    total_inertia: float,
    sizes: Sequence[int],
    settings: KMeansSettings,
) -> list[_LloydRun]:
    """Initialize from a sample and run one iteration, resampling to cover poorly fitted points."""
    reference_fits = [(dataset.mean[None], total_inertia)]
    for _ in range(_MAX_SAMPLING_ROUNDS):
        points, weights = dataset.sample(reference_fits)
        initial_centres = [
            kernels.starting_centres(
                points, weights, k, settings.restarts, settings.seed
            )
            for k in sizes
        ]
        runs = [
            _LloydRun(centres, settings, spare_points=points)
            for centres in initial_centres
        ]
        _run_lloyd_step(dataset, runs)
        poor_fits = [
            (centres, run.inertia)
            for centres, run in zip(initial_centres, runs)
            if run.inertia
            > _MAX_INERTIA_RATIO * (weights * kernels.nearest(points, centres)[1]).sum()
        ]
        if not poor_fits:
            break
        reference_fits.append(poor_fits[-1])
    return runs


def _run_lloyd_step(dataset: PointCloud, runs: Sequence[_LloydRun]) -> None:
    for run, stats in zip(
        runs, dataset.tally([(run.centres, run.earlier) for run in runs])
    ):
        run.advance(stats)


def _run_until_converged(dataset: PointCloud, runs: Sequence[_LloydRun]) -> None:
    while active_runs := [run for run in runs if not run.done]:
        _run_lloyd_step(dataset, active_runs)
