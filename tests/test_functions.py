import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, lit

from strataframe.functions import arithmetic, text
from strataframe.functions.bins import Bins
from strataframe.functions.columns import double_sql, text_sql
from strataframe.functions.distributions import two_sided_p_sql

NAN = float("nan")


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_sql_literals_round_trip(spark):
    strings = [
        "it's",
        "back\\slash",
        "line\nbreak",
        "${x}",
        "${spark.master}",
        "ü%_",
        "",
    ]
    doubles = [0.1, -1e-320, 1.7976931348623157e308, math.inf, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(text_sql, strings), *map(double_sql, doubles))
        .first()
    )
    assert list(row) == strings + doubles


def test_ratio_is_null_for_zero_or_null_divisor(numbers):
    quotient = arithmetic.ratio(lit(6.0), col("x"))
    assert evaluate(numbers([3, 0, -0.0, None]), quotient) == [2, None, None, None]


def test_total_treats_null_as_zero(numbers):
    assert evaluate(numbers([3, None]), arithmetic.total(col("x"), lit(1))) == [4, 1]


def test_antilog(numbers):
    assert evaluate(numbers([2, -1, None]), arithmetic.antilog(col("x"))) == [
        100,
        0.1,
        None,
    ]


def test_recode_maps_unknown_and_null_codes_to_default(numbers):
    label = arithmetic.recode(col("x"), {1: "one", 2: "two"}, "other")
    assert evaluate(numbers([1, 2, 3, None]), label) == ["one", "two", "other", "other"]


def test_bins_exclude_lower_edge_and_include_upper_edge(numbers):
    bins = Bins((0, 33, 40, 80), ("young", "middle", "old"))
    ages_df = numbers([0, 33, 34, 40, 80, 81, None, NAN])
    labels = [None, "young", "middle", "middle", "old", None, None, None]
    assert evaluate(ages_df, bins.label("x")) == labels
    assert evaluate(ages_df, bins.number("x")) == [None, 1, 2, 2, 3, None, None, None]
    assert evaluate(ages_df, bins.upper_edge("x")) == [
        None,
        33,
        40,
        40,
        80,
        None,
        None,
        None,
    ]


def test_bins_generate_interval_labels_and_validate_label_count():
    assert Bins.intervals([0, 1920, 1930]).labels == ("(0, 1920]", "(1920, 1930]")
    with pytest.raises(ValueError, match="do not fit"):
        Bins((0, 1, 2), ("only one",))


def test_numeric_codes_are_split_into_fixed_width_fields(numbers):
    widths = {"state": 1, "county": 3, "tract": 6, "block": 4}
    fields = text.split_fixed_width(text.format_integer_part(col("x")), widths)
    codes_df = numbers([60371066461001.0, 6037106.9, 1e20, None, NAN])
    assert evaluate(codes_df, array(*fields.values())) == [
        ["6", "037", "106646", "1001"],
        ["6", "037", "106", ""],
        ["1", "000", "000000", "0000"],
        [None] * 4,
        [None] * 4,
    ]


def test_plain_decimal_uses_shortest_form_without_exponent(numbers):
    values = [2.0, 0.5, -12.25, 60371000001001.0, 1e-7, 2e23, 0.1 + 0.2, -0.0, None]
    assert evaluate(numbers(values), text.format_plain_decimal(col("x"))) == [
        *(np.format_float_positional(value, trim="-") for value in values[:-2]),
        "0",
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_plain_decimal_round_trips(numbers, values):
    formatted = evaluate(numbers(values), text.format_plain_decimal(col("x")))
    assert [float(digits) for digits in formatted] == values
    assert "e" not in "".join(formatted).lower()


def test_line_equation_rounds_half_to_even_and_normalizes_negative_zero(table):
    df = table(
        "m double, b double", [(-0.25, 60.5), (1.5, -3.5), (-1e-9, -0.2), (None, 1.0)]
    )
    assert evaluate(df, text.format_line_equation(col("m"), col("b"))) == [
        "f(x)=-0.25000x+60",
        "f(x)=1.50000x+-4",
        "f(x)=0.00000x+0",
        None,
    ]


def test_formats_hypothesis_test_result(table):
    rows = [(2.5, 0.01, True), (0.1, 0.9, False), (None, None, None)]
    message = text.format_test_result(lit("a is b"), col("t"), col("p"), col("reject"))
    assert evaluate(table("t double, p double, reject boolean", rows), message) == [
        "Rejected: a is b (t=2.50000, p=0.01000)",
        "Not rejected: a is b (t=0.10000, p=0.90000)",
        "Not testable: a is b",
    ]


@pytest.mark.parametrize(
    ("df", "closed_form", "error"),
    [
        (1, lambda t: 2 * math.atan2(1, t) / math.pi, 1e-12),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t), 1e-12),
        (1e12, lambda t: math.erfc(t / math.sqrt(2)), 1e-5),
    ],
)
def test_p_values_match_closed_forms(numbers, df, closed_form, error):
    t_statistics = [0.0, 1e-6, -0.3, 1.0, 1.96, -4.0, 7.0]
    actual = evaluate(numbers(t_statistics), expr(two_sided_p_sql("x", double_sql(df))))
    assert actual == pytest.approx(
        [closed_form(abs(t)) for t in t_statistics], rel=error, abs=0
    )


def test_p_value_for_undefined_or_infinite_statistic(table):
    stats_df = table(
        "t double, df double", [(None, 5.0), (1.0, None), (1.0, 0.0), (math.inf, 5.0)]
    )
    assert evaluate(stats_df, expr(two_sided_p_sql("t", "df"))) == [
        None,
        None,
        None,
        0.0,
    ]
