from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from strataframe.operators import correlation, significance
from strataframe.operators.binned_ranks import estimate_spearman
from strataframe.operators.density import subgroup_density_curves, density_curves
from strataframe.operators.rank_correlation import spearman, spearman_tests
from tests.comparing import assert_rows_equal

GROUPS = {"a": [1, 2, 3, 4, 5], "b": [4, 5, 6, 7, 9], "c": [-20, -5, 10, 25, 40, 55]}


@pytest.fixture
def values(table):
    def make_df(groups):
        rows = [(level, float(value)) for level in groups for value in groups[level]]
        return table("level string, value double", rows)

    return make_df


def test_levene_selects_student_or_welch_t_test(values):
    result_df = significance.compare_level_means(values(GROUPS))
    assert_rows_equal(
        result_df.select(
            "level_a", "level_b", "levene_p", "test", "t", "df", "p_value", "reject"
        ),
        [
            ("a", "b", 0.759923, "student", -2.873685, 8.0, 0.020711, True),
            ("a", "c", 0.006597, "welch", -1.263260, 5.038076, 0.261801, False),
            ("b", "c", 0.006999, "welch", -0.983576, 5.056339, 0.370017, False),
        ],
        within=1e-6,
    )


def test_levene_statistics(values):
    result_df = significance.levene_tests(values(GROUPS)).select(
        "median_b", "w", "equal_variance"
    )
    expected = [(6.0, 0.1, True), (17.5, 12.334988, False), (17.5, 12.072340, False)]
    assert_rows_equal(result_df, expected, within=1e-6)


def test_pooled_flag_selects_student_or_welch_t_test(values):
    df = values({"a": GROUPS["a"], "c": GROUPS["c"]})
    student_df, welch_df = (
        significance.t_tests(df, pooled=pooled) for pooled in (True, False)
    )
    assert_rows_equal(student_df.select("t", "df"), [(-1.143384, 9.0)], within=1e-6)
    assert_rows_equal(welch_df.select("t", "df"), [(-1.263260, 5.038076)], within=1e-6)


def test_undefined_statistics_are_null(spark, values):
    groups = {"one": [1], "flat": [0.1] * 3, "level": [0.7] * 4, "two": [0.1, 0.7]}
    levels_df = significance.build_levels_table(spark, "f", {"x": ["none", *groups]})
    result_df = significance.compare_level_means(
        values(groups).withColumn("f", lit("x")), ["f"], levels=levels_df
    )
    rows_by_pair = {(row.level_a, row.level_b): row for row in result_df.collect()}
    assert list(rows_by_pair["none", "two"][3:]) == [
        0,
        2,
        None,
        pytest.approx(0.4),
        *[None] * 6,
    ]
    assert rows_by_pair["one", "flat"][-6:] == (None,) * 6
    assert rows_by_pair["flat", "level"][-6:] == (None, "welch", None, None, None, None)
    assert rows_by_pair["flat", "two"][-6:] == pytest.approx(
        (None, "welch", -1.0, 1.0, 0.5, False)
    )


def test_subgroups_are_tested_against_overall_mean(values):
    result_df = significance.subgroup_tests(values(GROUPS).toDF("g", "x"), "x", ["g"])
    row = result_df.where("level = 'a'").first()
    assert (row.overall_mean, row.t) == pytest.approx((9.4375, -9.104), abs=1e-6)
    assert row.p_value == pytest.approx(0.000807, abs=1e-6)


def test_pearson_and_linear_regression_on_small_sample(table):
    df = table(
        "x int, y int, flat double", zip(range(1, 6), [5, 6, 7, 8, 7], [0.1] * 5)
    )
    assert_rows_equal(
        correlation.pearson_matrix(df, df.columns),
        [("x", "y", 5, 0.832050), ("x", "flat", 5, None), ("y", "flat", 5, None)],
        within=1e-6,
    )
    assert_rows_equal(
        correlation.fit_linear_regressions(
            df, [("x", "y"), ("x", "flat"), ("flat", "x")]
        ),
        [
            ("x", "y", 5, 0.6, 4.8),
            ("x", "flat", 5, 0.0, 0.1),
            ("flat", "x", 5, None, None),
        ],
    )
    fitted = correlation.with_fitted_values(
        df, "y", {"x": "by_x", "flat": "by_flat"}
    ).first()
    assert (fitted.by_x, fitted.by_flat) == (pytest.approx(5.4), None)


def test_spearman_handles_tied_monotonic_and_constant_columns(table):
    rows = [(x, y, -(x**3), 1) for x, y in zip(range(1, 6), [5, 6, 7, 8, 7])]
    df = table("x int, y int, falling int, flat int", rows)
    assert_rows_equal(
        spearman_tests(df, df.columns).where("column_a = 'x'").drop("column_a"),
        [
            ("y", 5, 0.820783, 3.0, 0.088587, False),
            ("falling", 5, -1.0, 3.0, 0.0, True),
            ("flat", 5, None, None, None, None),
        ],
        within=1e-6,
    )


def make_measures_with_nulls(num_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=num_rows)
    return pd.DataFrame(
        {
            "far off": base + 1e6,
            "tied": np.where(
                rng.random(num_rows) < 0.3, np.nan, np.round(base).clip(0, 2)
            ),
            "skewed": np.where(
                base < -1, np.nan, np.exp(base + rng.normal(size=num_rows))
            ),
        }
    )


def pandas_pairwise_correlations(pdf, method):
    matrix = pdf.corr(method)
    return [
        (a, b, len(pdf[[a, b]].dropna()), float(matrix.loc[a, b]))
        for a, b in combinations(pdf.columns, 2)
    ]


def test_correlations_use_pairwise_complete_rows(spark, as_if_large):
    pdf = make_measures_with_nulls(600)
    df = spark.createDataFrame(pdf)
    columns = list(pdf.columns)
    assert_rows_equal(
        correlation.pearson_matrix(df, columns),
        pandas_pairwise_correlations(pdf, "pearson"),
    )
    assert_rows_equal(
        spearman(df, columns), pandas_pairwise_correlations(pdf, "spearman")
    )


def test_approx_spearman_matches_pandas_within_tolerance(spark):
    pdf = make_measures_with_nulls(30_000)
    estimates_df = estimate_spearman(spark.createDataFrame(pdf), list(pdf.columns))
    assert_rows_equal(
        estimates_df, pandas_pairwise_correlations(pdf, "spearman"), within=0.002
    )


def test_approx_spearman_uses_exact_ranks_for_single_bin_pair(spark):
    df = spark.range(30_000).selectExpr(
        "id as wide",
        "if(id between 100 and 110, -id, null) as rare",
        "id % 2 as parity",
    )
    estimates_df = estimate_spearman(df, df.columns)
    assert_rows_equal(
        estimates_df,
        pandas_pairwise_correlations(df.toPandas(), "spearman"),
        within=0.002,
    )


@pytest.mark.parametrize(("exact", "error"), [(True, 1e-9), (False, 0.005)])
def test_densities_match_brute_force_gaussian_kde(values, exact, error):
    rng = np.random.default_rng(5)
    groups = {
        "few": [1, 2, 3, 4, 5],
        "tails": rng.standard_cauchy(3000),
        "flat": [2, 2],
    }
    curves = density_curves(values(groups), ["level"], exact=exact).toPandas()
    assert set(curves.level) == {"few", "tails"}
    for level, curve in curves.sort_values("point").groupby("level"):
        sample = np.array(groups[level], float)
        h = sample.std(ddof=1) * len(sample) ** -0.2
        x = np.linspace(sample.min() - 3 * h, sample.max() + 3 * h, 200)
        density = (
            np.exp(-0.5 * ((x[:, None] - sample) / h) ** 2).mean(1)
            / h
            / (2 * np.pi) ** 0.5
        )
        assert curve.x.tolist() == pytest.approx(x)
        expected = np.where(density < 1e-12, 0, density)
        assert curve.density.tolist() == pytest.approx(expected, rel=error, abs=0)


def test_density_curves_are_normalised_independently(values):
    curves_df = subgroup_density_curves(
        values(GROUPS), "value", {"a": col("level") == "a"}
    )
    for name, curve in curves_df.toPandas().sort_values("x").groupby("curve"):
        assert set(curve.n) == {{"a": 5, "all": 16}[name]}
        assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.01)
