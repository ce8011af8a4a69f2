"""Statistical analysis of how customer spending relates to age, income and gender."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from strataframe.functions.bins import Bins
from strataframe.functions.text import format_line_equation, format_test_result
from strataframe.operators.correlation import fit_linear_regressions, with_fitted_values
from strataframe.operators.density import density_curves
from strataframe.operators.grouped import (
    group_means,
    grouped_range,
    melt_measure_by_level,
)
from strataframe.operators.rank_correlation import spearman_tests
from strataframe.operators.schema import rename_columns
from strataframe.operators.significance import compare_level_means, build_levels_table
from strataframe.operators.splits import is_train_row
from strataframe.plans.customers import (
    KEY,
    NUMERIC_COLUMNS,
    TARGET,
    read_prepared_split,
)
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.tables import CUSTOMERS
from strataframe.workspace import run_concurrently

# Bins for age (years) and income (thousands). Upper edges are inclusive, despite the labels.
AGE_BINS = Bins((0, 33, 40, 80), ("<33", "33-40", ">40"))
INCOME_BINS = Bins((0, 40, 66, 140), ("<40", "40-66", ">66"))

LEVELS = {
    "male": ("0", "1"),
    "age_binned": AGE_BINS.labels,
    "income_binned": INCOME_BINS.labels,
}
CATEGORIES = tuple(LEVELS)


def with_categories(customers: DataFrame) -> DataFrame:
    """Add the `male` indicator (1 if gender is exactly `Male`) and the age and income bins."""
    return customers.withColumns(
        {
            "male": col("gender").eqNullSafe("Male").cast("int"),
            "age_binned": AGE_BINS.label("age"),
            "income_binned": INCOME_BINS.label("annual_income"),
        }
    )


def _spending_by_level(customers: DataFrame) -> DataFrame:
    return melt_measure_by_level(with_categories(customers), TARGET, CATEGORIES)


def _run_group_tests(customers: DataFrame) -> DataFrame:
    levels_df = build_levels_table(customers.sparkSession, "category", LEVELS)
    return compare_level_means(
        _spending_by_level(customers), ["category"], levels=levels_df
    )


def _compute_density_curves(customers: DataFrame) -> DataFrame:
    return density_curves(_spending_by_level(customers), ["category", "level"])


def _compute_spending_ranges(customers: DataFrame) -> DataFrame:
    return rename_columns(
        grouped_range(with_categories(customers), TARGET, CATEGORIES),
        {
            "min_value": "min_score",
            "max_value": "max_score",
            "value_range": "score_range",
        },
    )


def _fit_regression_lines(customers: DataFrame) -> DataFrame:
    regressions_df = fit_linear_regressions(
        customers, list(combinations(NUMERIC_COLUMNS, 2))
    )
    return regressions_df.withColumn(
        "equation", format_line_equation(col("slope"), col("intercept"))
    )


def mall_grouped_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and spending range for each combination of gender, age bin and income bin."""
    return _compute_spending_ranges(CUSTOMERS.read(spark, source_dir))


def mall_spearman_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Spearman correlation test and regression line for each pair of numeric columns."""
    customers = CUSTOMERS.read(spark, source_dir)
    tests_df = spearman_tests(customers, NUMERIC_COLUMNS).drop("df")
    return tests_df.join(
        _fit_regression_lines(customers).drop("n"), ["column_a", "column_b"]
    )


def fitted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's spending from separate linear regressions on age and on income."""
    output_cols = {"age": "fitted_by_age", "annual_income": "fitted_by_income"}
    fitted_df = with_fitted_values(
        CUSTOMERS.read(spark, source_dir), TARGET, output_cols
    )
    return fitted_df.select(KEY, TARGET, *output_cols.values())


def mall_group_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether mean spending differs between genders, age bins and income bins."""
    return _run_group_tests(CUSTOMERS.read(spark, source_dir))


def mall_test_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each `mall_group_tests` result as a sentence for reporting."""
    tests_df = mall_group_tests(spark, source_dir)
    key_cols = ["category", "level_a", "level_b"]
    null_hypothesis = format_string(
        f"mean {TARGET} is the same for %s %s and %s", *key_cols
    )
    result_text = format_test_result(
        null_hypothesis, col("t"), col("p_value"), col("reject")
    )
    return tests_df.select(*key_cols, result_text.alias("verdict"))


def density_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the spending density curve for each gender, age bin and income bin."""
    return _compute_density_curves(CUSTOMERS.read(spark, source_dir)).drop("mean")


def mall_explore(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the Spearman correlation tests and group tests on the prepared training customers only.

    Saves the `split` and, for the training rows, `lines`, `densities`, `level_means` and `ranges`.
    """
    outputs = JobOutputs.of(spark, "mall_explore", output_dir)
    train_df = outputs.save("split", read_prepared_split(spark, source_dir)).filter(
        is_train_row()
    )
    reports = {
        "lines": _fit_regression_lines(train_df),
        "densities": lambda: _compute_density_curves(train_df),
        "level_means": group_means(with_categories(train_df), TARGET, CATEGORIES),
        "ranges": _compute_spending_ranges(train_df),
    }
    results = run_concurrently(
        spark,
        {
            "ranks": lambda: spearman_tests(train_df, NUMERIC_COLUMNS),
            "groups": lambda: _run_group_tests(train_df),
            "findings": lambda: outputs.save_all(reports),
        },
    )
    result_cols = ["df", "p_value", "reject"]
    spearman_exprs = [
        "'spearman'",
        "column_a",
        "column_b",
        "n",
        "n",
        "rho",
        *result_cols,
    ]
    group_exprs = ["category", "level_a", "level_b", "n_a", "n_b", "t", *result_cols]
    tests_df = (
        results["groups"]
        .selectExpr(*group_exprs)
        .union(results["ranks"].selectExpr(*spearman_exprs))
    )
    return tests_df.toDF(
        "family", "side_a", "side_b", "n_a", "n_b", "statistic", *result_cols
    )


JOBS = (
    mall_grouped_range,
    mall_spearman_tests,
    fitted_values,
    mall_group_tests,
    mall_test_verdicts,
    density_by_group,
    mall_explore,
)
