"""Row filters that always exclude missing values, including NaN.

To push a filter on a double column down to the source scan, see `SourceTable.read`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from strataframe.functions.columns import quoted_col, nan_to_null_sql, quoted
from strataframe.operators.schema import resolve_fields

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


def filter_not_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no null or NaN values in the given columns."""
    # The plain null check allows predicate pushdown to file and database scans.
    predicates = [
        f"{quoted(field.name)} is not null and {nan_to_null_sql(field)} is not null"
        for field in resolve_fields(df, columns)
    ]
    return df.filter(" and ".join(predicates) or "true")


def filter_by_comparison(
    df: DataFrame, column: str, comparison: str, value: object
) -> DataFrame:
    """Filter rows by comparing a column to a constant with `<`, `<=`, `=`, `>=` or `>`."""
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; use one of {list(_COMPARISONS)}"
        )
    return filter_not_missing(df, [column]).filter(
        _COMPARISONS[comparison](quoted_col(column), value)
    )


def filter_by_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Keep rows where the column equals one of the given values."""
    return df.filter(quoted_col(column).isin(*values))


def filter_by_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows in the inclusive date range, including timestamps at any time on `end_date`."""
    return df.filter(
        (quoted_col(column) >= start_date)
        & (quoted_col(column) < end_date + timedelta(days=1))
    )
