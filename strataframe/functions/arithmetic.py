"""Column expressions for arithmetic and for mapping codes to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null if either is null or the divisor is zero."""
    return try_divide(dividend, divisor)


def total(*cols: Column) -> Column:
    """Sum columns row-wise, treating nulls as zero."""
    return sum((coalesce(col, lit(0)) for col in cols), lit(0))


def antilog(exponent: Column, base: float = 10.0) -> Column:
    """Raise `base` to the power of a column."""
    return F.pow(lit(base), exponent)


def recode(
    code: Column, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map codes to labels, using `default` for null or unmapped codes."""
    cases = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*cases, lit(default).cast("string"))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given range, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
