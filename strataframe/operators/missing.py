"""Report, drop and fill missing values. Empty strings are not treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

from strataframe.functions.columns import nan_to_null_sql
from strataframe.operators.filters import filter_not_missing
from strataframe.operators.reshape import aggregate_per_column
from strataframe.operators.schema import resolve_fields, drop_columns

# Missing-value percentages above which a column or row is flagged as mostly missing.
MAX_COLUMN_MISSING_PERCENT = 75.0
MAX_ROW_MISSING_PERCENT = 50.0

# Minimum fraction of non-missing values required to keep a column or row when pruning.
MIN_COLUMN_FILL_RATE = 0.5
MIN_ROW_FILL_RATE = 0.75


def nulls_by_column(
    df: DataFrame,
    names: Sequence[str] | None = None,
    limit: float = MAX_COLUMN_MISSING_PERCENT,
) -> DataFrame:
    """Return `num_rows_missing`, `percent_rows_missing` and an `over_limit` flag per column."""
    return build_null_report(count_non_nulls(df, names), limit)


def build_null_report(
    counts: DataFrame, limit: float = MAX_COLUMN_MISSING_PERCENT
) -> DataFrame:
    """Build the `nulls_by_column` report from the output of `count_non_nulls`."""
    return (
        with_missing_stats(counts)
        .withColumn("over_limit", col("percent_rows_missing") > limit)
        .drop("non_null", "row_count")
    )


def count_non_nulls(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the `non_null` count and `row_count` for each `column_name`."""
    return aggregate_per_column(
        df,
        names,
        lambda f: {"non_null": f"count({nan_to_null_sql(f)})", "row_count": "count(*)"},
    )


def with_missing_stats(counts: DataFrame) -> DataFrame:
    """Add `num_rows_missing` and `percent_rows_missing`, based on `non_null` and `row_count`."""
    return counts.selectExpr(
        "*",
        "row_count - non_null as num_rows_missing",
        "try_divide(100D * (row_count - non_null), row_count) as percent_rows_missing",
    )


def nulls_by_row(
    df: DataFrame,
    names: Sequence[str] | None = None,
    limit: float = MAX_ROW_MISSING_PERCENT,
) -> DataFrame:
    """Count rows (`n`) by number of missing values, flagging percentages above `limit`."""
    num_cols = len(resolve_fields(df, names))
    percent_missing = try_divide(100.0 * col("num_cols_missing"), lit(num_cols))
    return (
        df.groupBy(expr(f"{_missing_count_sql(df, names)} as num_cols_missing"))
        .agg(count("*").alias("n"))
        .select(
            "num_cols_missing",
            percent_missing.alias("percent_cols_missing"),
            "n",
            (percent_missing > limit).alias("over_limit"),
        )
    )


def null_rate(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return a single-row summary of the table's shape, missing cells and complete row count."""
    num_cols = len(resolve_fields(df, names))
    return df.selectExpr(f"{_missing_count_sql(df, names)} as gaps").selectExpr(
        "count(*) as row_count",
        f"{num_cols} as column_count",
        "coalesce(sum(gaps), 0) as missing_cells",
        f"try_divide(100D * sum(gaps), count(*) * {num_cols}) as percent_missing",
        "count_if(gaps = 0) as complete_rows",
    )


def _missing_count_sql(df: DataFrame, names: Sequence[str] | None) -> str:
    """Return SQL counting a row's missing values, summed pairwise for a shallow expression tree."""
    terms = [
        f"int({nan_to_null_sql(field)} is null)" for field in resolve_fields(df, names)
    ]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return terms[0] if terms else "int(0)"


def drop_sparse_columns(
    df: DataFrame,
    min_fill_rate: float = MIN_COLUMN_FILL_RATE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Drop columns populated in fewer than `min_fill_rate` of the rows, rounded half to even.

    Pass precomputed `count_non_nulls` output as `counts` to avoid another scan.
    """
    if not resolve_fields(df):
        return df
    column_counts = (count_non_nulls(df) if counts is None else counts).collect()
    return df.drop(
        *[
            name
            for name, non_null, row_count in column_counts
            if non_null < round(min_fill_rate * row_count)
        ]
    )


def drop_sparse_rows(
    df: DataFrame,
    min_fill_rate: float = MIN_ROW_FILL_RATE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows populated in fewer than `min_fill_rate` of the columns, rounded half to even."""
    num_cols = len(resolve_fields(df, names))
    return df.filter(
        f"{_missing_count_sql(df, names)} <= {num_cols - round(min_fill_rate * num_cols)}"
    )


def prune_missing(
    df: DataFrame,
    drop_cols: Sequence[str] = (),
    min_column_fill_rate: float = MIN_COLUMN_FILL_RATE,
    min_row_fill_rate: float = MIN_ROW_FILL_RATE,
) -> DataFrame:
    """Drop `drop_cols`, then sparse columns, then rows that are sparse in the remaining columns."""
    pruned_df = drop_sparse_columns(drop_columns(df, drop_cols), min_column_fill_rate)
    return drop_sparse_rows(pruned_df, min_row_fill_rate)


def drop_mostly_missing_columns(
    df: DataFrame, limit: float = MAX_COLUMN_MISSING_PERCENT
) -> DataFrame:
    """Drop columns in which strictly more than `limit` percent of the values are missing."""
    return drop_flagged_columns(df, nulls_by_column(df, limit=limit))


def drop_flagged_columns(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Drop columns flagged as `over_limit` in a `nulls_by_column` report."""
    flagged_rows = report_df.filter("over_limit").select("column_name").collect()
    return df.drop(*[row.column_name for row in flagged_rows])


def complete_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing values."""
    return filter_not_missing(df, [field.name for field in resolve_fields(df, names)])


def fill_missing_with_constants(
    df: DataFrame, fill_values: Mapping[str, object]
) -> DataFrame:
    """Fill missing values with a constant per column, preserving each column's data type."""
    return df.withColumns(
        {
            field.name: coalesce(
                expr(nan_to_null_sql(field)),
                lit(fill_values[field.name]).cast(field.dataType),
            )
            for field in resolve_fields(df, list(fill_values))
        }
    )
