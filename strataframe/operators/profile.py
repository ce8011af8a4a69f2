"""Table profiling: shape, column types and descriptive statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import StructField

from strataframe.functions.columns import (
    NAN_SQL,
    quote_identifiers,
    array_sql,
    aliased_exprs,
    as_double_sql,
    nan_to_null_sql,
    quoted,
    text_sql,
)
from strataframe.operators.grouped import moments_sql
from strataframe.operators.missing import MAX_COLUMN_MISSING_PERCENT, with_missing_stats
from strataframe.operators.quantiles import QUARTILES, column_quantiles
from strataframe.operators.reshape import aggregate_per_column, fill_missing_column_rows
from strataframe.operators.schema import (
    resolve_fields,
    is_numeric,
    get_logical_type,
    numeric_columns,
    get_column_role,
)
from strataframe.workspace import create_literal_table

STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
_MISSING_STAT_COLUMNS = ("num_rows_missing", "percent_rows_missing")


def shapes(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Return the `row_count` and `column_count` of each named table."""
    shape_dfs = [
        df.agg(
            lit(name).alias(name_col),
            count("*").alias("row_count"),
            lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shape_dfs)


def get_column_roles(df: DataFrame) -> DataFrame:
    """Return each column's logical type (`kind`) and `role`, using only the schema."""
    rows = [
        (field.name, get_logical_type(field), get_column_role(field))
        for field in df.schema
    ]
    return create_literal_table(
        df.sparkSession, rows, "column_name string, kind string, role string"
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's `kind`, `role` and `non_null` count, plus the table's `row_count`."""

    def build_aggs(field: StructField) -> dict[str, str]:
        return {
            "kind": text_sql(get_logical_type(field)),
            "role": text_sql(get_column_role(field)),
            "non_null": f"count({nan_to_null_sql(field)})",
            "row_count": "count(*)",
        }

    return aggregate_per_column(df, df.columns, build_aggs)


def describe(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
    *,
    exact: bool = True,
) -> DataFrame:
    """Compute `n`, mean, sample stddev, min, max and quartiles per `column_name` and group.

    Without grouping, all-null columns are still included. With `exact=False` only the quartiles
    are approximated, which saves one scan on a large table.
    """
    measures = numeric_columns(df) if measures is None else measures
    stats_df = column_quantiles(
        df, measures, QUARTILES, by, exact=exact, with_moments=True
    )
    stats_df = stats_df.selectExpr(
        *quote_identifiers(by), "column_name", "n", *STATISTICS
    )
    return stats_df if by else fill_missing_column_rows(stats_df, measures)


def summarize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's logical type, missing-value stats and, if numeric, `describe` stats."""

    def build_aggs(field: StructField) -> dict[str, str]:
        # `describe` already counts numeric columns, so avoid reading them in this pass.
        return {
            "kind": text_sql(
                "number" if is_numeric(field) else get_logical_type(field)
            ),
            "non_null": (
                "bigint(null)" if is_numeric(field) else f"count({quoted(field.name)})"
            ),
            "row_count": "count(*)",
        }

    stats_df = aggregate_per_column(df, columns, build_aggs)
    numeric_cols = [
        field.name for field in resolve_fields(df, columns) if is_numeric(field)
    ]
    if numeric_cols:
        stats_df = stats_df.join(describe(df, numeric_cols), "column_name", "left")
        stats_df = stats_df.withColumn("non_null", coalesce("non_null", "n"))
    else:
        stats_df = stats_df.withColumns(
            dict.fromkeys(STATISTICS, lit(None).cast("double"))
        )
    return with_missing_stats(stats_df).selectExpr(
        "column_name",
        "kind",
        "non_null",
        *_MISSING_STAT_COLUMNS,
        f"percent_rows_missing > {MAX_COLUMN_MISSING_PERCENT} as mostly_missing",
        *STATISTICS,
    )


def running_profile(df: DataFrame) -> DataFrame:
    """Compute the subset of `summarize` that needs a single aggregation and so supports streaming.

    Each column gets `rows_seen`, missing-value stats and, if numeric, its mean, standard
    deviation, min and max.
    """
    fields = resolve_fields(df)
    # NaN is a placeholder for non-null values in non-numeric columns.
    values_sql = array_sql(
        (
            as_double_sql(f.name)
            if is_numeric(f)
            else f"nvl2({quoted(f.name)}, {NAN_SQL}, null)"
        )
        for f in fields
    )
    names_sql = array_sql(text_sql(field.name) for field in fields)
    moment_aggs = {
        name: sql
        for name, sql in moments_sql(as_double_sql("cell")).items()
        if name != "n"
    }
    stats_df = (
        df.selectExpr(f"posexplode({values_sql}) as (place, cell)")
        .groupBy(expr(f"{names_sql}[place] as column_name"))
        .agg(
            *aliased_exprs(
                {"row_count": "count(*)", "non_null": "count(cell)", **moment_aggs}
            )
        )
    )
    return with_missing_stats(stats_df).selectExpr(
        "column_name", "row_count as rows_seen", *_MISSING_STAT_COLUMNS, *moment_aggs
    )
