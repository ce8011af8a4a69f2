"""Gaussian kernel density estimation (KDE) with Scott's rule for the bandwidth.

Evaluating every value at every grid point would multiply the row count by the grid size. Instead,
values are binned into cells one eighth of a bandwidth wide, and each cell is aggregated to a few
power sums from which its kernels can be evaluated at any point (the fast Gauss transform of
Greengard and Strain, 1991). For a value d and a grid point z, both measured in bandwidths from the
midpoint of the value's cell,

    exp(-(z - d)^2 / 2) = exp(-z^2 / 2) * sum over k of z^k / k! * d^k * exp(-d^2 / 2).

The input is therefore scanned twice, and only the aggregated sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    aliased_exprs,
    number,
)
from strataframe.functions.distributions import flush_to_zero_sql
from strataframe.operators.grouped import moments
from strataframe.operators.joins import join_lookup
from strataframe.workspace import materialize_stats

CURVE_POINTS = 200

# The grid extends this many bandwidths beyond the minimum and maximum values.
_MARGIN_BANDWIDTHS = 3

# Beyond this many bandwidths, a kernel contributes less than 1e-31 of its peak.
_CUTOFF_BANDWIDTHS = 12

_CELLS_PER_BANDWIDTH = 8

# Within the cutoff, |z * d| is at most 0.75, so these series lengths keep each kernel's relative
# error below 1e-12 (comparable to double-precision summation error) and 0.5%, respectively.
_EXACT_TERMS, _ROUGH_TERMS = 14, 5


def density_curves(
    values_df: DataFrame,
    by: Sequence[str],
    *,
    num_points: int = CURVE_POINTS,
    exact: bool = True,
) -> DataFrame:
    """Compute an independently normalised KDE curve per group for the non-null `value` column.

    Each row contains the group keys, the grid `point` index, the curve's `n`, `mean` and
    `bandwidth`, and the `density` at `x`. Groups with fewer than two distinct values are omitted.
    With `exact=False`, fewer series terms are used and the relative error is at most 0.5%.
    """
    if not by or num_points < 2:
        raise ValueError("Curves need at least one grouping column and two points")
    group_cols = quote_identifiers(by)
    num_terms = _EXACT_TERMS if exact else _ROUGH_TERMS
    grids_df = materialize_stats(_compute_curve_grids(values_df, by, num_points))

    def join_grids(df: DataFrame) -> DataFrame:
        return join_lookup(df, grids_df, by, "inner", match_nulls=True)

    cells_df = join_grids(_compute_power_sums(join_grids(values_df), by, num_terms))
    kernels_df = _compute_kernel_sums(cells_df, num_points, num_terms).selectExpr(
        *group_cols, "point", "kernels"
    )
    zeros_df = grids_df.selectExpr(
        *group_cols, f"explode(sequence(0, {num_points - 1})) as point", "0D"
    )
    totals_df = (
        kernels_df.union(zeros_df)
        .groupBy(*group_cols, "point")
        .agg(expr("sum(kernels) as kernels"))
    )
    density_sql = f"kernels / (n * bandwidth * {double_sql(math.sqrt(2 * math.pi))})"
    return join_grids(totals_df).selectExpr(
        *group_cols,
        "point",
        "n",
        "mean",
        "bandwidth",
        "start + point * step as x",
        f"{flush_to_zero_sql(density_sql)} as density",
    )


def _compute_curve_grids(
    values_df: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    return (
        moments(values_df, by=by)
        .filter("std > 0")
        .withColumn("bandwidth", expr("std * pow(n, -0.2D)"))
        .selectExpr(
            *quote_identifiers(by),
            "n",
            "mean",
            "bandwidth",
            f"min_value - {_MARGIN_BANDWIDTHS} * bandwidth as start",
            f"(max_value - min_value + {2 * _MARGIN_BANDWIDTHS} * bandwidth) / {num_points - 1} as step",
        )
    )


def _compute_power_sums(
    values_df: DataFrame, by: Sequence[str], num_terms: int
) -> DataFrame:
    """Compute each cell's power sums `_sum<k>` and midpoint `_middle` (bandwidths from `start`)."""
    midpoint_sql = (
        f"(floor(_place * {_CELLS_PER_BANDWIDTH}) + 0.5D) / {_CELLS_PER_BANDWIDTH}"
    )
    return (
        values_df.selectExpr(
            *quote_identifiers(by), "coalesce((value - start) / bandwidth, 0) as _place"
        )
        .withColumn("_middle", expr(midpoint_sql))
        .withColumn("_offset", expr("coalesce(_place - _middle, 0)"))
        .withColumn("_damping", expr("coalesce(exp(-0.5D * _offset * _offset), 0)"))
        .groupBy(*quote_identifiers(by), "_middle")
        .agg(
            *aliased_exprs(
                {
                    f"_sum{k}": f"sum(_damping{' * _offset' * k})"
                    for k in range(num_terms)
                }
            )
        )
    )


def _compute_kernel_sums(
    cells_df: DataFrame, num_points: int, num_terms: int
) -> DataFrame:
    """Evaluate each cell's kernel sum (`kernels`) at every grid `point` within the cutoff."""
    series_sql = f"_sum{num_terms - 1}"
    for k in reversed(range(1, num_terms)):
        series_sql = f"(_sum{k - 1} + _z * {double_sql(1 / k)} * {series_sql})"
    return (
        cells_df.selectExpr(
            "*",
            f"greatest(ceil((_middle - {_CUTOFF_BANDWIDTHS}) * bandwidth / step), 0) as _first",
            f"least(floor((_middle + {_CUTOFF_BANDWIDTHS}) * bandwidth / step), {num_points - 1}) as _last",
        )
        .filter("_first <= _last")
        .withColumn("point", expr("explode(sequence(int(_first), int(_last)))"))
        .withColumn("_z", expr("point * step / bandwidth - _middle"))
        .withColumn("kernels", expr(f"exp(-0.5D * _z * _z) * {series_sql}"))
    )


def subgroup_density_curves(
    df: DataFrame,
    measure: str,
    subgroups: Mapping[str, Column],
    population_label: str = "all",
) -> DataFrame:
    """Compute `density_curves` for all rows and for each named subgroup, keyed by `curve`."""
    subgroup_labels = [when(condition, name) for name, condition in subgroups.items()]
    values_df = df.select(
        explode(array(lit(population_label), *subgroup_labels)).alias("curve"),
        number(measure).alias("value"),
    )
    return density_curves(values_df.dropna(), ["curve"])
