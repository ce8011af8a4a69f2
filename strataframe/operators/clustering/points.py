"""The distinct points of a table, held on the executors for the passes of a k-means fit."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from strataframe.functions.columns import quote_identifiers, quoted_col, double_sql
from strataframe.operators.array_sums import sum_over_batches
from strataframe.operators.clustering import kernels
from strataframe.operators.clustering.model import squared_distance_sql
from strataframe.operators.scaling import Scaler
from strataframe.workspace import cached

# Each way of favouring points for the starting sample adds about this many.
SAMPLE_POINTS = 2000

# Fewer points than this are not worth a task of their own.
_POINTS_PER_TASK = 20_000


def build_weighted_points(
    table: DataFrame,
    scaler: Scaler,
    seed: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """One row per distinct complete point: scaled `x0`, `x1`, ..., its `weight` and its `luck`.

    `luck` is uniform from 0 to 1 and depends only on the unscaled point and the seed, so samples
    are the same for any layout of the rows.
    """
    features = quote_identifiers(scaler.features)
    axes = {f"x{i}": scaler.scaled_sql(name) for i, name in enumerate(scaler.features)}
    return (
        table.groupBy(*quote_identifiers(by), *features)
        .agg(F.sum(quoted_col(weight) if weight else lit(1)).alias("_copies"))
        .selectExpr(
            *quote_identifiers(by),
            *[f"{sql} as {name}" for name, sql in axes.items()],
            "double(_copies) as weight",
            f"xxhash64({seed}, {', '.join(features)}) / {double_sql(2**64)} + 0.5 as luck",
        )
        .filter(" and ".join(f"{name} is not null" for name in axes))
    )


def importance_sample(points: DataFrame, shares: Sequence[str]) -> DataFrame:
    """Sample `weighted_points`, raising the weights of those kept to stand for the rest.

    Each of `shares` is SQL text that sums to at most 1 over the points, so it adds no more than
    `SAMPLE_POINTS` to the expected size. Favouring far points keeps the rare extremes that decide
    where centres belong (Bachem, Lucic and Krause, 2018).
    """
    summed = " + ".join(f"coalesce({share}, 0)" for share in shares)
    return (
        points.withColumn("_chance", expr(f"least(1, {SAMPLE_POINTS} * ({summed}))"))
        .filter("luck <= _chance")
        .withColumn("weight", expr("weight / _chance"))
        .drop("_chance", "luck")
    )


class PointCloud:
    """Cached `weighted_points`, with the two kinds of pass that k-means makes over them."""

    def __init__(self, points: DataFrame) -> None:
        self.axes = [name for name in points.columns if name not in ("weight", "luck")]
        means = [f"sum({axis} * weight) / sum(weight)" for axis in self.axes]
        self.distinct, rows, *mean = points.selectExpr(
            "count(*)", "sum(weight)", *means
        ).first()
        self.rows = int(rows or 0)
        self.mean = np.array(mean, dtype=float)
        self._tasks = max(1, math.ceil(self.distinct / _POINTS_PER_TASK))
        self._points = points

    def _distance_sql(self, centres: np.ndarray) -> str:
        each = [
            squared_distance_sql(self.axes, list(map(double_sql, c))) for c in centres
        ]
        return f"array_min(array({', '.join(each)}))"

    def total_inertia(self) -> float:
        """The summed squared distances of all rows to their mean."""
        return float(self.tally([(self.mean[None], None)])[0][0, kernels.INERTIA])

    def sample(
        self, guides: Sequence[tuple[np.ndarray, float]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Points and weights of a bounded sample that favours points far from the guides.

        A guide is a set of centres with its inertia over all rows.
        """
        shares = [f"1 / {self.distinct}", f"weight / {self.rows}"] + [
            f"try_divide(weight * {self._distance_sql(centres)}, {double_sql(inertia)})"
            for centres, inertia in guides
        ]
        sampled = (
            importance_sample(self._points, shares)
            .select(*self.axes, "weight")
            .toArrow()
        )
        *axes, weights = (values.to_numpy() for values in sampled.columns)
        return np.array(axes), weights

    def tally(
        self, models: Sequence[tuple[np.ndarray, np.ndarray | None]]
    ) -> list[np.ndarray]:
        """`kernels.tally` over all points for several (centres, earlier centres), in one pass."""

        def tally_batch(batch: np.ndarray) -> np.ndarray:
            return np.vstack(
                [kernels.tally(batch[:-1], batch[-1], *model) for model in models]
            )

        sizes = [len(centres) for centres, _ in models]
        shape = (sum(sizes), kernels.SUMS + len(self.axes))
        sums = sum_over_batches(
            self._points.drop("luck"), tally_batch, shape, self._tasks
        )
        return np.split(sums, np.cumsum(sizes)[:-1])


@contextmanager
def point_cloud(
    table: DataFrame, scaler: Scaler, seed: int, weight: str | None = None
) -> Iterator[PointCloud]:
    """The `PointCloud` of a table's complete rows, for the length of one fit."""
    with cached(build_weighted_points(table, scaler, seed, weight=weight)) as points:
        yield PointCloud(points)
