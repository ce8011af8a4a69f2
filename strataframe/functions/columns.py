"""Helpers for quoting identifiers and consistently treating NaN as null.

Expressions repeated for every column of a wide table are built as SQL strings, because constructing
them through the Column API takes longer than executing them on a small table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import DoubleType, FloatType, StructField

NAN_SQL = "double('NaN')"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names for use in `select`, `groupBy` or `partitionBy`."""
    return [quoted(name) for name in names]


def aliased_exprs(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of aliases to SQL expressions into columns for `agg` or `select`."""
    return [expr(f"{sql} as {quoted(name)}") for name, sql in expressions.items()]


def partition_by_sql(names: Iterable[str]) -> str:
    """Build a window PARTITION BY clause, or an empty string if no columns are given."""
    partition_keys = ", ".join(quote_identifiers(names))
    return f"partition by {partition_keys}" if partition_keys else ""


def array_sql(expressions: Iterable[str]) -> str:
    """Build a SQL array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def text_sql(text: str) -> str:
    """Build a SQL string literal, escaping `$` to prevent `${setting}` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double_sql(number: float | None) -> str:
    """Build a full-precision SQL double literal."""
    return "double(null)" if number is None else f"double('{float(number)!r}')"


def is_float(field: StructField) -> bool:
    """Return whether a field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null_sql(field: StructField) -> str:
    """Build SQL that replaces a column's NaN values with null."""
    name = quoted(field.name)
    if is_float(field):
        return f"nanvl({name}, {field.dataType.simpleString()}(null))"
    return name


def cast_sql(field: StructField, dtype: str) -> str:
    """Build SQL that casts a column, mapping NaN to null and normalising -0.0 in string casts."""
    normalize_zero_sql = " + 0" if is_float(field) and dtype == "string" else ""
    return f"cast({nan_to_null_sql(field)}{normalize_zero_sql} as {dtype})"


def as_double_sql(name: str) -> str:
    """Build SQL that casts a column to double, replacing NaN with null."""
    return f"nanvl(double({quoted(name)}), double(null))"


def number(name: str) -> Column:
    """Cast a column to double, replacing NaN with null."""
    return expr(as_double_sql(name))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into downstream filters."""
    return explode(array(value))
