"""Frequency statistics: value counts, ranks, distinct values and histograms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit, spark_partition_id

from strataframe.functions.bins import bin_number_sql, equal_width_edges
from strataframe.functions.columns import (
    aliased_exprs,
    as_double_sql,
    nan_to_null_sql,
    quoted,
)
from strataframe.operators.ranking import with_rank
from strataframe.operators.reshape import melt, fill_missing_column_rows
from strataframe.operators.scaling import column_ranges
from strataframe.operators.schema import resolve_fields
from strataframe.workspace import create_literal_table, spread

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_SKETCH_SIZE_BITS = 14

# Pre-aggregate sketches into this many buckets so no single task merges one from every partition.
_MERGE_BUCKETS = 256


def value_counts(
    df: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    """Return `column_name`, `value` and the count `n` for every non-missing value, however rare."""
    long_df = melt(df, columns, dtype=dtype)
    return long_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Add `frequency_rank` to `value_counts` output: descending count, then ascending value."""
    return with_rank(
        counts_df, ["column_name"], [desc("n"), asc("value")], "frequency_rank"
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Return each distinct `value` per column, with one null row if any values are missing."""
    return melt(df, columns, dtype=dtype, with_missing=True).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact distinct count, `n_distinct`, for each column.

    Values are compared in their original data types, so large integers do not lose precision.
    """
    fields = resolve_fields(df, columns)
    columns_by_type = defaultdict(list)
    for field in fields:
        columns_by_type[field.dataType.simpleString()].append(field.name)
    distinct_dfs = [
        melt(spread(df), same_type_cols, dtype=dtype).distinct().select("column_name")
        for dtype, same_type_cols in columns_by_type.items()
    ]
    counts_df = (
        reduce(DataFrame.union, distinct_dfs)
        .groupBy("column_name")
        .agg(count("*").alias("n_distinct"))
    )
    return fill_missing_column_rows(
        counts_df, [field.name for field in fields], ["n_distinct"]
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the exact `non_null` count and a HyperLogLog estimate of `n_distinct` per column."""
    fields = resolve_fields(df, columns)
    columns = [field.name for field in fields]
    hash_exprs = {
        f.name: f"nvl2({nan_to_null_sql(f)}, xxhash64({quoted(f.name)}), null)"
        for f in fields
    }
    hashed_df = df.select(*aliased_exprs(hash_exprs))
    estimate_sql = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n))"
    report_df = (
        melt(hashed_df, columns, dtype="bigint")
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(
            *aliased_exprs(
                {
                    "n": "count(*)",
                    "sketch": f"hll_sketch_agg(value, {_SKETCH_SIZE_BITS})",
                }
            )
        )
        .groupBy("column_name")
        .agg(*aliased_exprs({"non_null": "sum(n)", "n_distinct": estimate_sql}))
    )
    return fill_missing_column_rows(report_df, columns, ["non_null", "n_distinct"])


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width, left-closed bins. The last bin also includes the maximum.

    `bins` maps each column to its number of bins. The range of a constant column is padded by 0.5
    on each side.
    """
    return _count_in_bins(df, bins, lambda _: 0.5, right_closed=False)


def binned_counts(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width, right-closed bins. The first bin also includes the minimum.

    The range of a constant column is padded on each side by 0.1% of its absolute value, or by
    0.001 if it is zero.
    """
    return _count_in_bins(
        df, bins, lambda value: 0.001 * (abs(value) or 1), right_closed=True
    )


def _count_in_bins(
    df: DataFrame,
    bins: Mapping[str, int],
    constant_padding_fn: Callable[[float], float],
    *,
    right_closed: bool,
) -> DataFrame:
    """Return `column_name`, `bin`, both edges and the count `n` per bin, including empty bins."""
    if any(num_bins < 1 for num_bins in bins.values()):
        raise ValueError("Every column needs at least one bin")
    edges = {}
    for name, min_value, max_value in column_ranges(df, list(bins)).collect():
        if min_value is not None:
            padding = constant_padding_fn(min_value) if min_value == max_value else 0.0
            edges[name] = equal_width_edges(
                min_value - padding, max_value + padding, bins[name]
            )

    all_bins_df = create_literal_table(
        df.sparkSession,
        [
            (name, bin_number, lower, upper, 0)
            for name in edges
            for bin_number, (lower, upper) in enumerate(pairwise(edges[name]), start=1)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double, n bigint",
    )
    if not edges:
        return all_bins_df

    numeric_df = df.selectExpr(
        *[f"{as_double_sql(name)} as {quoted(name)}" for name in edges]
    )
    binned_df = numeric_df.selectExpr(
        *[
            f"{bin_number_sql(quoted(name), bin_edges, right_closed=right_closed)} as {quoted(name)}"
            for name, bin_edges in edges.items()
        ]
    )
    long_df = melt(binned_df, list(edges), into=("column_name", "bin"), dtype="int")
    return (
        all_bins_df.unionByName(
            long_df.withColumn("n", lit(1)), allowMissingColumns=True
        )
        .groupBy("column_name", "bin")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )
