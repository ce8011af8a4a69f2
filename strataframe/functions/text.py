"""Column expressions for formatting numbers and splitting strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_string,
    get,
    isnan,
    length,
    lit,
    overlay,
    printf,
    repeat,
    rpad,
    sequence,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

# Seventeen significant digits are enough to round-trip any double.
_MAX_SIGNIFICANT_DIGITS = 17


def format_integer_part(value: Column) -> Column:
    """Format the integer part of a number without padding or scientific notation."""
    overflows_bigint = F.abs(value.cast("double")) >= 2.0**63
    return (
        when(isnan(value), None)
        .when(overflows_bigint, format_string("%.0f", value.cast("double")))
        .otherwise(value.try_cast("bigint").cast("string"))
    )


def split_fixed_width(text: Column, widths: Mapping[str, int]) -> dict[str, Column]:
    """Split a string into named fixed-width fields. Short input gives truncated or empty fields."""
    fields, start = {}, 1
    for name, width in widths.items():
        fields[name] = substring(text, start, width)
        start += width
    return fields


def format_plain_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation."""
    candidates = transform(
        sequence(lit(0), lit(_MAX_SIGNIFICANT_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), value),
    )
    shortest = F.slice(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == value),
        1,
        1,
    )
    return when(value == 0, "0").otherwise(
        get(transform(shortest, _expand_scientific_notation), 0)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), "-.", "")
    decimal_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    unsigned = (
        when(decimal_pos.isNull(), digits)
        .when(decimal_pos <= 0, concat(lit("0."), repeat(zero, -decimal_pos), digits))
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, zero))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    return concat(when(scientific.startswith("-"), "-").otherwise(""), unsigned)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number to fixed decimal places, rounding half to even and avoiding negative zero."""
    return when(
        value.isNotNull(),
        format_string(f"%.{decimals}f", bround(value, decimals) + 0.0),
    )


def format_line_equation(slope: Column, intercept: Column) -> Column:
    """Format a line equation for a chart legend, such as `f(x)=-0.25000x+61`; null if undefined."""
    return concat(
        lit("f(x)="),
        format_fixed_point(slope, 5),
        lit("x+"),
        format_fixed_point(intercept, 0),
    )


def format_test_result(
    hypothesis: Column, statistic: Column, p_value: Column, reject: Column
) -> Column:
    """The outcome of a test in words, such as `Rejected: <claim> (t=2.50000, p=0.01000)`."""
    summary = concat(
        when(reject, "Rejected: ").when(~reject, "Not rejected: "),
        hypothesis,
        format_string(
            " (t=%s, p=%s)",
            format_fixed_point(statistic, 5),
            format_fixed_point(p_value, 5),
        ),
    )
    return coalesce(summary, concat(lit("Not testable: "), hypothesis))
