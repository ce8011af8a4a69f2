"""Wide-to-long reshaping, so that one Spark job can process any number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from strataframe.functions.columns import (
    quote_identifiers,
    array_sql,
    cast_sql,
    aliased_exprs,
    quoted,
    text_sql,
)
from strataframe.operators.schema import resolve_fields
from strataframe.workspace import create_literal_table


def melt(
    df: DataFrame,
    value_cols: Sequence[str],
    id_cols: Sequence[str] = (),
    *,
    into: tuple[str, str] = ("column_name", "value"),
    dtype: str = "double",
    with_missing: bool = False,
) -> DataFrame:
    """Unpivot `value_cols` into rows of `id_cols`, column name and value.

    Values are cast to `dtype`. Missing values are dropped unless `with_missing` is set.
    """
    if not value_cols:
        raise ValueError("Name at least one column")
    name_col, value_col = quote_identifiers(into)
    value_exprs = (cast_sql(field, dtype) for field in resolve_fields(df, value_cols))
    # Exploding one array generates far less code than `unpivot` and is faster on wide tables.
    long_df = df.selectExpr(
        *quote_identifiers(id_cols),
        f"posexplode({array_sql(value_exprs)}) as (_place, _cell)",
    )
    if not with_missing:
        long_df = long_df.filter("_cell is not null")
    name_sql = f"{array_sql(map(text_sql, value_cols))}[_place]"
    return long_df.selectExpr(
        *quote_identifiers(id_cols),
        f"{name_sql} as {name_col}",
        f"_cell as {value_col}",
    )


def melt_levels(
    df: DataFrame,
    categories: Sequence[str],
    id_cols: Sequence[str] = (),
    dtype: str = "string",
) -> DataFrame:
    """Unpivot categorical columns into rows of `id_cols`, `category` and non-null `level`."""
    return melt(df, categories, id_cols, into=("category", "level"), dtype=dtype)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str] | None,
    build_aggs: Callable[[StructField], Mapping[str, str]],
) -> DataFrame:
    """Aggregate columns in a single pass, returning one row per `column_name`.

    `build_aggs` returns the named SQL aggregate expressions for one column. An empty input still
    produces one row per column.
    """
    fields = resolve_fields(df, columns)
    if not fields:
        raise ValueError("Name at least one column")
    records = []
    for field in fields:
        exprs = {"column_name": text_sql(field.name), **build_aggs(field)}
        records.append(
            ", ".join(f"{sql} as {quoted(name)}" for name, sql in exprs.items())
        )
    records_sql = array_sql(f"struct({record})" for record in records)
    return df.selectExpr(f"{records_sql} as report").selectExpr("inline(report)")


def fill_missing_keys(
    stats_df: DataFrame, keys_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each key in `keys_df` missing from `stats_df`, which must have unique keys.

    Added rows have zero in `count_cols` and null in the other non-key columns.
    """
    stat_cols = [name for name in stats_df.columns if name not in keys_df.columns]
    return (
        stats_df.unionByName(keys_df, allowMissingColumns=True)
        .groupBy(*quote_identifiers(keys_df.columns))
        .agg(*aliased_exprs({name: f"max({quoted(name)})" for name in stat_cols}))
        .fillna(0, list(count_cols))
    )


def fill_missing_column_rows(
    stats_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Apply `fill_missing_keys` to statistics keyed by `column_name`."""
    keys_df = create_literal_table(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return fill_missing_keys(stats_df, keys_df, count_cols)
