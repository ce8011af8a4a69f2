import numpy as np
import pandas as pd
import pytest

from strataframe.operators import frequencies, grouped, missing, outliers, profile
from strataframe.operators.schema import set_row_key
from tests.comparing import assert_rows_equal, collect_tuples

NAN = float("nan")


@pytest.fixture
def gappy(table):
    rows = [
        (1, 1, 10.0, "x", None),
        (2, 2, NAN, "", None),
        (3, 3, None, None, None),
        (4, None, None, None, None),
        (5, 5, 50.0, "x", 7),
    ]
    return set_row_key(
        table("id int, a int, `b.1` double, `c c` string, d int", rows), "id"
    )


def test_nulls_by_column(gappy):
    assert_rows_equal(
        missing.nulls_by_column(gappy, limit=60),
        [
            ("a", 1, 20.0, False),
            ("b.1", 3, 60.0, False),
            ("c c", 2, 40.0, False),
            ("d", 4, 80.0, True),
        ],
    )
    assert_rows_equal(
        missing.nulls_by_column(gappy.limit(0), ["a"]), [("a", 0, None, None)]
    )


def test_nulls_by_row_and_overall(gappy):
    assert_rows_equal(
        missing.nulls_by_row(gappy), [(i, 25.0 * i, 1, i > 2) for i in range(5)]
    )
    assert_rows_equal(missing.null_rate(gappy), [(5, 4, 10, 50.0, 1)])


def test_prune_missing_rounds_half_to_even_and_filters_rows_on_remaining_columns(gappy):
    pruned = missing.prune_missing(gappy)
    assert pruned.columns == ["id", "a", "b.1", "c c"]
    assert_rows_equal(pruned.select("id"), [(1,), (2,), (5,)])


def test_drops_and_fills_missing_values(gappy):
    assert "d" not in missing.drop_mostly_missing_columns(gappy).columns
    assert "d" in missing.drop_mostly_missing_columns(gappy, limit=80).columns
    assert_rows_equal(missing.complete_rows(gappy).select("id"), [(5,)])
    filled = missing.fill_missing_with_constants(gappy, {"b.1": 0, "c c": "None"})
    assert filled.dtypes == gappy.dtypes
    assert collect_tuples(filled)[1:3] == [
        (2, 2, 0.0, "", None),
        (3, 3, 0.0, "None", None),
    ]


def test_describe_includes_single_value_and_all_null_columns(table):
    df = table("n int, value double, empty double", [(1, 7.0, NAN), (2, None, None)])
    for exact in (True, False):
        assert_rows_equal(
            profile.describe(df, exact=exact),
            [
                ("n", 2, 1.5, 0.5**0.5, 1.0, 1.25, 1.5, 1.75, 2.0),
                ("value", 1, 7.0, None, *[7.0] * 5),
                ("empty", 0, *[None] * 7),
            ],
        )


def test_summarize_includes_string_columns(gappy):
    assert_rows_equal(
        profile.summarize(gappy, ["c c", "d"]),
        [
            ("c c", "text", 3, 2, 40.0, False, *[None] * 7),
            ("d", "number", 1, 4, 80.0, True, 7.0, None, *[7.0] * 5),
        ],
    )
    assert (
        profile.summarize(gappy, ["c c"]).columns
        == profile.summarize(gappy, ["d"]).columns
    )


def test_constant_column_has_exactly_zero_stddev(spark):
    row = grouped.moments(
        spark.range(1000, numPartitions=7).selectExpr("0.1D as value")
    ).first()
    assert (row.mean, row.std) == (0.1, 0.0)


def test_sigma_bands(numbers):
    assert grouped.fit_sigma_bands(numbers([1, 2, 3, None]), "x", -6, 10).edges == (
        -6,
        1,
        3,
        10,
    )
    single_row_df = numbers([1])
    assert_rows_equal(
        single_row_df.select(grouped.fit_sigma_bands(single_row_df, "x").label("x")),
        [(None,)],
    )


def test_values_are_ranked_by_count_and_then_by_code_point(table):
    words = table("w string", [(word,) for word in ["b", "b", "a", "B", "é", "", None]])
    ranked = frequencies.rank_by_frequency(frequencies.value_counts(words, ["w"]))
    assert_rows_equal(
        ranked.drop("column_name"),
        [("b", 2, 1), ("", 1, 2), ("B", 1, 3), ("a", 1, 4), ("é", 1, 5)],
    )


def test_distinct_counts_compare_values_in_native_type(table):
    df = table(
        "big bigint, x double, text string, empty int",
        [(2**60, 0.0, "a", None), (2**60 + 1, -0.0, "A", None), (None, NAN, "", None)],
    )
    expected = [("big", 2), ("x", 1), ("text", 3), ("empty", 0)]
    assert_rows_equal(frequencies.distinct_counts(df), expected)
    assert_rows_equal(
        frequencies.estimate_distinct_counts(df).drop("non_null"), expected
    )
    assert_rows_equal(frequencies.distinct_values(df, ["x"]), [("x", 0.0), ("x", None)])


def test_estimated_distinct_counts_are_within_tolerance_and_capped_at_row_count(spark):
    df = spark.range(300_000).selectExpr("id", "id % 40000 as repeated")
    estimates = dict(
        frequencies.estimate_distinct_counts(df).drop("non_null").collect()
    )
    assert estimates == pytest.approx({"id": 300_000, "repeated": 40_000}, rel=0.03)
    assert estimates["id"] <= 300_000


@pytest.mark.parametrize(
    "values", [np.arange(11.0), np.arange(31) / 10, np.full(3, 4.0)]
)
def test_left_and_right_closed_bins_match_numpy_and_pandas(numbers, values):
    df = numbers([*values.tolist(), None])
    left_closed = frequencies.histograms(df, {"x": 10}).toPandas().sort_values("bin")
    counts, edges = np.histogram(values, 10)
    assert left_closed.n.tolist() == counts.tolist()
    assert left_closed.upper_edge.tolist() == pytest.approx(edges[1:])
    right_closed = (
        frequencies.binned_counts(df, {"x": 10}).toPandas().sort_values("bin")
    )
    assert (
        right_closed.n.tolist()
        == pd.Series(values).value_counts(bins=10, sort=False).tolist()
    )


def test_histogram_is_empty_when_all_values_are_missing(numbers):
    assert frequencies.histograms(numbers([None, NAN]), {"x": 10}).isEmpty()


@pytest.fixture
def straying(numbers):
    return numbers([-20, *range(1, 8), 30, None, NAN])


def test_iqr_fences_and_outlier_counts(straying):
    expected = [("x", 9, 2.0, 6.0, 4.0, -4.0, 12.0, 1, 1)]
    assert_rows_equal(outliers.count_outliers(straying, ["x"]), expected)


@pytest.mark.parametrize(("signed", "low_score"), [(False, 16.0), (True, -16.0)])
def test_outlier_distances(straying, signed, low_score):
    scored = outliers.Fences.fit(straying).score(straying, signed=signed)
    assert [row.x_outlier for row in scored.collect()] == [
        low_score,
        *[0] * 7,
        18,
        0,
        0,
    ]
    assert_rows_equal(
        outliers.filter_outlier_rows(scored), [(-20.0, low_score), (30.0, 18.0)]
    )
    assert outliers.Fences.fit(scored).score(scored).columns == scored.columns


def test_describe_distances_excludes_zeros(straying):
    summary = outliers.describe_distances(outliers.Fences.fit(straying).score(straying))
    assert_rows_equal(
        summary, [("x_outlier", 2, 17.0, 2**0.5, 16.0, 16.5, 17.0, 17.5, 18.0)]
    )


def test_fences_fitted_on_all_null_column_flag_no_outliers(numbers):
    assert_rows_equal(
        outliers.Fences.fit(numbers([None])).score(numbers([5])), [(5.0, 0.0)]
    )


def test_outliers_are_detected_with_per_group_fences(table):
    rows = [("a", x) for x in (1, 1, 1, 1, 100)] + [("b", 100)] * 4 + [(None, 7)]
    df = table("id int, g string, x int", [(i, *row) for i, row in enumerate(rows)])
    result = outliers.find_outlier_values(df, ["id"], ["x"], ["g"])
    assert_rows_equal(result, [(4, "a", "x", 100.0, 1.0, 1.0, 99.0)])
