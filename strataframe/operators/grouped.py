"""Grouped summary statistics for a measure."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strataframe.functions.bins import Bins
from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    aliased_exprs,
    as_double_sql,
    quoted,
)
from strataframe.operators.filters import filter_not_missing
from strataframe.operators.joins import with_group_stats
from strataframe.operators.reshape import melt_levels
from strataframe.workspace import materialize_stats

SIGMA_LABELS = ("<-1sig", "-1sig~1sig", ">1sig")


def moments_sql(value_sql: str) -> dict[str, str]:
    """Return SQL aggregates `n`, `mean`, `std` (sample), `min_value` and `max_value` for a double.

    Constant input is special-cased to give an exact mean and a standard deviation of exactly zero,
    which floating-point sums do not guarantee.
    """
    is_constant = f"min({value_sql}) = max({value_sql})"
    return {
        "n": f"count({value_sql})",
        "mean": f"if({is_constant}, min({value_sql}), avg({value_sql}))",
        "std": f"if(count({value_sql}) < 2, null, if({is_constant}, 0D, stddev_samp({value_sql})))",
        "min_value": f"min({value_sql})",
        "max_value": f"max({value_sql})",
    }


def moments(df: DataFrame, measure: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of a measure per group."""
    return df.groupBy(*quote_identifiers(by)).agg(
        *aliased_exprs(moments_sql(as_double_sql(measure)))
    )


def grouped_range(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Compute `n`, `min_value`, `max_value` and `value_range` per observed combination of `by`.

    Rows with a missing measure or grouping key are excluded.
    """
    min_sql = f"min({quoted(measure)})"
    max_sql = f"max({quoted(measure)})"
    agg_exprs = {"n": "count(*)", "min_value": min_sql, "max_value": max_sql}
    agg_exprs["value_range"] = f"{max_sql} - {min_sql}"
    return (
        filter_not_missing(df, [*by, measure])
        .groupBy(*quote_identifiers(by))
        .agg(*aliased_exprs(agg_exprs))
    )


def melt_measure_by_level(
    df: DataFrame, measure: str, categories: Sequence[str], dtype: str = "string"
) -> DataFrame:
    """Unpivot to `category`, `level` and the measure as `value`, skipping missing values."""
    projected_df = df.selectExpr(
        f"{as_double_sql(measure)} as _value", *map(quoted, categories)
    )
    long_df = melt_levels(
        projected_df.filter("_value is not null"), categories, ["_value"], dtype
    )
    return long_df.withColumnRenamed("_value", "value")


def subgroup_moments(
    df: DataFrame, measure: str, categories: Sequence[str]
) -> DataFrame:
    """Compute `moments` per `category` and `level`, along with `overall_mean` and `overall_std`.

    The whole table is treated as an extra category, so both are computed in a single pass.
    """
    long_df = melt_measure_by_level(
        df.withColumn("_all", lit("")), measure, [*categories, "_all"]
    )
    stats_df = materialize_stats(moments(long_df, by=["category", "level"]))
    overall_df = stats_df.filter("category = '_all'").selectExpr(
        "mean as overall_mean", "std as overall_std"
    )
    return with_group_stats(stats_df.filter("category != '_all'"), overall_df, by=())


def group_means(
    df: DataFrame, measure: str, categories: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Compute `n` and `mean` of a measure per `category` and `level`.

    `range_low` and `range_high` are `sigmas` standard deviations below and above the overall mean.
    """
    margin_sql = f"{double_sql(sigmas)} * overall_std"
    return subgroup_moments(df, measure, categories).selectExpr(
        "category",
        "level",
        "n",
        "mean",
        f"overall_mean - {margin_sql} as range_low",
        f"overall_mean + {margin_sql} as range_high",
    )


def fit_sigma_bands(
    df: DataFrame,
    measure: str,
    lower_bound: float = -math.inf,
    upper_bound: float = math.inf,
) -> Bins:
    """Fit three bins, split at one standard deviation below and above the mean.

    Returns empty bins if the measure has fewer than two values.
    """
    mean, std = moments(df, measure).select("mean", "std").first()
    if std is None:
        return Bins((), ())
    return Bins((lower_bound, mean - std, mean + std, upper_bound), SIGMA_LABELS)
