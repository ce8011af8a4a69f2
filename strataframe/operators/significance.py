"""Levene's test and t-tests between groups.

Input rows are aggregated to a few moments per level. Each test is then computed from one or two
aggregated rows, so the number of passes does not depend on the number of levels or measures. All
tests are two-sided and uncorrected for multiple comparisons. Undefined tests return nulls.

`values_df` is in long format: the `family_cols`, a `level` and a non-null `value`. Levels are
compared only within a family, meaning rows with the same values in `family_cols`.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    aliased_exprs,
    quoted,
)
from strataframe.functions.distributions import two_sided_p_sql, flush_to_zero_sql
from strataframe.operators.grouped import moments, moments_sql, subgroup_moments
from strataframe.operators.joins import equi_join, build_level_pairs, with_group_stats
from strataframe.operators.quantiles import quantiles
from strataframe.workspace import create_literal_table, materialize_stats

ALPHA = 0.05

_PAIR_COLUMNS = ("level_a", "level_b", "n_a", "n_b")
_RESULT_COLUMNS = ("t", "df", "p_value", "reject")
_MIN_SAMPLE_CONDITION = "n_a >= 2 and n_b >= 2"


def t_tests(
    values_df: DataFrame,
    family_cols: Sequence[str] = (),
    *,
    pooled: bool,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the means of each pair of levels with Student's (`pooled`) or Welch's t-test."""
    pairs_df = build_level_pairs(
        materialize_stats(moments(values_df, by=[*family_cols, "level"])), family_cols
    )
    tests_df = with_significance(
        _with_t_statistic(pairs_df, "mean", "std", pooled=str(pooled)), alpha
    )
    return tests_df.selectExpr(
        *quote_identifiers(family_cols),
        *_PAIR_COLUMNS,
        "mean_a",
        "mean_b",
        *_RESULT_COLUMNS,
    )


def levene_tests(
    values_df: DataFrame, family_cols: Sequence[str] = (), *, alpha: float = ALPHA
) -> DataFrame:
    """Test each pair of levels for equal variance with Levene's test, centred on exact medians."""
    pairs_df = build_level_pairs(
        materialize_stats(_compute_level_stats(values_df, family_cols)), family_cols
    )
    return _with_levene_test(pairs_df, alpha).selectExpr(
        *quote_identifiers(family_cols),
        *_PAIR_COLUMNS,
        "median_a",
        "median_b",
        "w",
        "levene_p as p_value",
        "equal_variance",
    )


def compare_level_means(
    values_df: DataFrame,
    family_cols: Sequence[str] = (),
    *,
    levels: DataFrame | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the means of each pair of levels, using Levene's test to select the t-test.

    Student's test is used where equal variances are not rejected, and Welch's otherwise. `levels`
    may list the levels to compare (`family_cols`, `level` and an optional `position` for ordering).
    Listed levels with no values are reported with a count of 0.
    """
    stats_df = _compute_level_stats(values_df, family_cols)
    if levels is not None:
        stats_df = equi_join(
            levels, stats_df, [*family_cols, "level"], "left", match_nulls=True
        )
        stats_df = stats_df.fillna(0, ["n"])
    order_col = "position" if "position" in stats_df.columns else "level"
    pairs_df = _with_levene_test(
        build_level_pairs(materialize_stats(stats_df), family_cols, order_col), alpha
    )
    tests_df = with_significance(
        _with_t_statistic(pairs_df, "mean", "std", pooled="equal_variance"), alpha
    )
    return tests_df.selectExpr(
        *quote_identifiers(family_cols),
        *_PAIR_COLUMNS,
        "mean_a",
        "mean_b",
        "levene_p",
        f"case when equal_variance then 'student' when {_MIN_SAMPLE_CONDITION} then 'welch' end as test",
        *_RESULT_COLUMNS,
    )


def build_levels_table(
    spark: SparkSession, family_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build the `levels` table for `compare_level_means` from each family's ordered levels."""
    rows = [
        (name, *indexed_level)
        for name, family_levels in levels.items()
        for indexed_level in enumerate(family_levels)
    ]
    return create_literal_table(
        spark, rows, f"{quoted(family_col)} string, position int, level string"
    )


def subgroup_tests(
    df: DataFrame, measure: str, categories: Sequence[str], *, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-sample t-test for every `level` of each `category` against the overall mean."""
    return t_test_against_overall_mean(subgroup_moments(df, measure, categories), alpha)


def t_test_against_overall_mean(levels: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add a one-sample t-test to per-level `moments` that include an `overall_mean` column."""
    tests_df = levels.selectExpr(
        "*",
        "if(std > 0, (mean - overall_mean) / (std / sqrt(n)), null) as t",
        "n - 1 as df",
    )
    return with_significance(tests_df, alpha).drop("min_value", "max_value", "df")


def with_significance(tests_df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `p_value` and `reject` from the `t` statistic and `df` (degrees of freedom) columns."""
    return (
        tests_df.withColumn("p_value", expr(two_sided_p_sql("t", "df")))
        .withColumn("p_value", expr(flush_to_zero_sql("p_value")))
        .withColumn("reject", expr(f"p_value <= {double_sql(alpha)}"))
    )


def _compute_level_stats(values_df: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Compute each level's moments, median, and moments of absolute deviations from the median."""
    group_cols = [*family_cols, "level"]
    medians_df = quantiles(values_df, group_cols, {"median": 0.5}).selectExpr(
        *quote_identifiers(group_cols), "median"
    )
    # Two values are equidistant from their midpoint, so ignore differences caused by rounding it.
    tolerance = f"{double_sql(4 * sys.float_info.epsilon)} * max(abs(value))"
    deviation_aggs = {
        "median": "max(median)",
        "spread": "avg(distance)",
        "spread_std": f"if(max(distance) - min(distance) > {tolerance}, stddev_samp(distance), 0)",
    }
    return (
        with_group_stats(values_df, medians_df, group_cols)
        .withColumn("distance", expr("abs(value - median)"))
        .groupBy(*quote_identifiers(group_cols))
        .agg(*aliased_exprs(moments_sql("value") | deviation_aggs))
    )


def _with_levene_test(pairs_df: DataFrame, alpha: float) -> DataFrame:
    """Add Levene's test. For two levels, W is the square of Student's t on absolute deviations."""
    tests_df = with_significance(
        _with_t_statistic(pairs_df, "spread", "spread_std", pooled="true"), alpha
    )
    result_exprs = ["t * t as w", "p_value as levene_p", "not reject as equal_variance"]
    return tests_df.selectExpr("*", *result_exprs).drop(*_RESULT_COLUMNS)


def _with_t_statistic(
    pairs_df: DataFrame, mean_prefix: str, std_prefix: str, pooled: str
) -> DataFrame:
    """Add `t` and `df`: Student's where the SQL condition `pooled` is true, otherwise Welch's."""
    variance_a = f"pow({std_prefix}_a, 2)"
    variance_b = f"pow({std_prefix}_b, 2)"
    student_dof = "(n_a + n_b - 2)"
    pooled_variance = (
        f"((n_a - 1) * {variance_a} + (n_b - 1) * {variance_b}) / {student_dof}"
    )
    student_se_sq = f"{pooled_variance} * (1 / n_a + 1 / n_b)"

    se_sq_a = f"{variance_a} / n_a"
    se_sq_b = f"{variance_b} / n_b"
    welch_se_sq = f"({se_sq_a} + {se_sq_b})"
    weight_a = f"{se_sq_a} / {welch_se_sq}"
    weight_b = f"{se_sq_b} / {welch_se_sq}"
    welch_dof = f"1 / (pow({weight_a}, 2) / (n_a - 1) + pow({weight_b}, 2) / (n_b - 1))"

    is_defined = (
        f"if({_MIN_SAMPLE_CONDITION}, least({student_se_sq}, {welch_se_sq}) > 0, false)"
    )
    t_sql = f"({mean_prefix}_a - {mean_prefix}_b) / sqrt(if({pooled}, {student_se_sq}, {welch_se_sq}))"
    dof_sql = f"if({pooled}, {student_dof}, {welch_dof})"
    return (
        pairs_df.withColumn("_defined", expr(is_defined))
        .selectExpr(
            "*",
            f"if(_defined, {t_sql}, null) as t",
            f"if(_defined, {dof_sql}, null) as df",
        )
        .drop("_defined")
    )
