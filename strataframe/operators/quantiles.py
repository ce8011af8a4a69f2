"""Exact quantiles for groups of any size, without sorting or collecting a whole group.

Values are first counted in narrow histogram buckets, which allows map-side aggregation. Cumulative
counts over a group's buckets identify the few that contain the target ranks. While any of those is
too large, another scan splits them into sub-buckets. Only then are their values counted
individually, so only counts and a few small buckets are ever shuffled. Approximate mode stops as
soon as the buckets are within the rank error, which saves the final scan on a large table.

Each bucket is a row with its group keys, the group size `n`, its initial bucket ID `_cell`, the
`_count` of values between `_low` and `_high`, and the number of smaller values `_below`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    aliased_exprs,
    partition_by_sql,
    quoted,
)
from strataframe.operators.joins import join_lookup, with_group_stats
from strataframe.operators.reshape import melt
from strataframe.workspace import is_broadcastable, materialize_stats

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maximum number of rows to sort in a single task.
MOST_ROWS_TO_SORT = 100_000

# Maximum rank error of an approximate quantile, as a fraction of the group size.
RANK_ERROR = 0.001

# Log-scale bucket ID that is non-decreasing in the value and needs no data statistics. Bucket width
# is 1% of the value's magnitude; adding 750 makes the logarithm of any double positive. There are
# under 300,000 buckets in total, so a window over a group's buckets is small at any row count.
_INITIAL_BUCKET_SQL = (
    "coalesce(floor(signum(value) * (ln(abs(double(value))) + 750) * 100), 0)"
)
_SPLITS_PER_BUCKET = 1024

_MOMENT_COLUMNS = ("mean", "std", "min_value", "max_value")


def column_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    *,
    exact: bool = True,
    with_moments: bool = False,
) -> DataFrame:
    """Compute `quantiles` per group and `column_name`, omitting those with no non-null values."""
    values_df = melt(df, measures, by)
    quantiles_df = quantiles(
        values_df, [*by, "column_name"], probabilities, exact=exact
    )
    return quantiles_df if with_moments else quantiles_df.drop(*_MOMENT_COLUMNS)


def quantiles(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    *,
    exact: bool = True,
) -> DataFrame:
    """Compute per-group `moments` and named quantiles of the non-null `value` column.

    Exact quantiles are interpolated at position `probability * (n - 1)` of the sorted values.
    Approximate quantiles are within `RANK_ERROR` of that position.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError("Quantiles must lie from 0 to 1")
    ranks, quantile_exprs = {}, []
    for i, (name, probability) in enumerate(probabilities.items()):
        position = f"((n - 1) * {double_sql(probability)})"
        ranks |= {f"_under{i}": f"floor({position})", f"_over{i}": f"ceil({position})"}
        interpolation_sql = f"_under{i} + (_over{i} - _under{i}) * ({position} % 1)"
        quantile_exprs.append(f"{interpolation_sql} as {quoted(name)}")
    rank_values_df = values_at_ranks(values_df, by, ranks, 0.0 if exact else RANK_ERROR)
    return rank_values_df.selectExpr("*", *quantile_exprs).drop(*ranks)


def values_at_ranks(
    values_df: DataFrame,
    by: Sequence[str],
    ranks: Mapping[str, str],
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute per-group `moments` of the non-null `value` column and its values at given ranks.

    Each rank is a zero-based SQL expression in terms of the group size `n`. The returned value may
    come from a rank up to `rank_error * n` lower.
    """
    group_cols = quote_identifiers(by)
    rank_conditions = {
        name: f"({rank}) - _below between 0 and _count - 1"
        for name, rank in ranks.items()
    }
    has_target_rank = " or ".join(rank_conditions.values())
    unresolved = f"(_low < _high and _count > {double_sql(rank_error)} * n)"

    values_df = values_df.selectExpr(
        *group_cols, "value", f"{_INITIAL_BUCKET_SQL} as _cell"
    )
    initial_buckets = materialize_stats(
        _count_initial_buckets(values_df, by).filter(has_target_rank)
    )
    group_moments = _refine_std(
        initial_buckets.selectExpr(*group_cols, "n", *_MOMENT_COLUMNS), values_df, by
    )
    buckets = initial_buckets.drop(*_MOMENT_COLUMNS)
    while not buckets.filter(
        f"{unresolved} and _count > {MOST_ROWS_TO_SORT}"
    ).isEmpty():
        sub_buckets = _count_sub_buckets(
            _filter_to_buckets(values_df, buckets.filter(unresolved), by), by
        )
        buckets = materialize_stats(
            buckets.filter(f"not {unresolved}").unionByName(
                sub_buckets.filter(has_target_rank)
            )
        )

    resolved_df = buckets.filter(f"not {unresolved}").unionByName(
        group_moments, allowMissingColumns=True
    )
    if not buckets.filter(unresolved).isEmpty():
        value_counts = _count_by_exact_value(
            _filter_to_buckets(values_df, buckets.filter(unresolved), by), by
        )
        resolved_df = value_counts.unionByName(resolved_df, allowMissingColumns=True)
    moment_aggs = {name: f"max({name})" for name in _MOMENT_COLUMNS}
    rank_aggs = {
        name: f"max(_low) filter (where {condition})"
        for name, condition in rank_conditions.items()
    }
    return resolved_df.groupBy(*group_cols, "n").agg(
        *aliased_exprs(moment_aggs | rank_aggs)
    )


def _count_initial_buckets(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count values per initial bucket and attach each group's moments in the same pass."""
    buckets = values_df.groupBy(*quote_identifiers(by), "_cell").agg(
        expr("count(*) as _count"),
        expr("min(value) as _low"),
        expr("max(value) as _high"),
        expr("sum(double(value)) as _sum"),
        expr("var_pop(value) as _variance"),
    )
    over_group = f"over ({partition_by_sql(by)})"
    sum_of_squares = (
        f"sum(_count * (_variance + pow(_sum / _count - _mean, 2))) {over_group}"
    )
    return (
        buckets.selectExpr(
            "*",
            f"sum(_count) over ({partition_by_sql(by)} order by _cell) - _count as _below",
            f"sum(_count) {over_group} as n",
            f"sum(_sum) {over_group} / sum(_count) {over_group} as _mean",
            f"min(_low) {over_group} as min_value",
            f"max(_high) {over_group} as max_value",
        )
        .selectExpr(
            "*",
            "if(min_value = max_value, min_value, _mean) as mean",
            f"sqrt(try_divide(if(min_value = max_value, 0, {sum_of_squares}), n - 1)) as std",
        )
        .drop("_sum", "_variance", "_mean")
    )


def _refine_std(
    moments_df: DataFrame, values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Recompute the standard deviation for groups where it is tiny relative to the mean.

    Subtracting the group minimum first avoids loss of precision. This takes an extra pass and is
    rarely needed.
    """
    is_imprecise = "std > 0 and std < 1e-6 * abs(mean)"
    if moments_df.filter(is_imprecise).isEmpty():
        return moments_df
    minimums_df = (
        moments_df.filter(is_imprecise)
        .selectExpr(*quote_identifiers(by), "min_value")
        .distinct()
    )
    refined_df = (
        with_group_stats(values_df, minimums_df, by)
        .groupBy(*quote_identifiers(by))
        .agg(expr("count(*) as n"), expr("stddev_samp(value - min_value) as std"))
    )
    masked_df = moments_df.withColumn("std", expr(f"if({is_imprecise}, null, std)"))
    return masked_df.unionByName(refined_df, allowMissingColumns=True)


def _filter_to_buckets(
    values_df: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    if is_broadcastable(buckets):
        # A semi join on the bucket ID alone is much cheaper and filters out most rows up front.
        values_df = values_df.join(
            broadcast(buckets.select("_cell")), "_cell", "left_semi"
        )
    joined_df = join_lookup(
        values_df, buckets, [*by, "_cell"], "inner", match_nulls=True
    )
    return joined_df.filter("value between _low and _high")


def _count_sub_buckets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sub_bucket_id = expr(
        f"floor((value - _low) / (_high - _low) * {_SPLITS_PER_BUCKET}) as _part"
    )
    sub_buckets = bucketed_df.groupBy(
        *quote_identifiers(by), "_cell", "n", "_below", sub_bucket_id
    ).agg(
        expr("count(*) as _count"),
        expr("min(value) as _low"),
        expr("max(value) as _high"),
    )
    return _add_rank_offsets(sub_buckets, by, "_part").drop("_part")


def _count_by_exact_value(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = bucketed_df.groupBy(
        *quote_identifiers(by), "n", "_below", expr("value as _low")
    )
    return _add_rank_offsets(grouped.agg(expr("count(*) as _count")), by, "_low")


def _add_rank_offsets(
    sub_buckets: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Add the counts of preceding sub-buckets to the `_below` inherited from the parent bucket."""
    running_count = (
        f"sum(_count) over ({partition_by_sql([*by, '_below'])} order by {order_col})"
    )
    return sub_buckets.withColumn("_below", expr(f"_below + {running_count} - _count"))
