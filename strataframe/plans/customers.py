"""Jobs that profile the customer data and prepare it for predicting spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strataframe.operators import frequencies, missing
from strataframe.operators.outliers import Fences
from strataframe.operators.profile import column_info, describe
from strataframe.operators.rows import head
from strataframe.operators.schema import add_missing_columns
from strataframe.operators.splits import split_exact, split_by_hash
from strataframe.plans.extracts import mall_acquire
from strataframe.plans.outputs import JobOutputs
from strataframe.plans.preparation import prepare_dataset
from strataframe.sources.tables import CUSTOMERS
from strataframe.workspace import snapshot

KEY = "customer_id"
TARGET = "spending_score"
NUMERIC_COLUMNS = ("age", "annual_income", TARGET)
BIN_COUNTS = dict.fromkeys(NUMERIC_COLUMNS, 10)


def mall_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count customers by gender and by ten equal-width bins of each numeric column.

    Saves `first_rows`, `columns`, `statistics`, `nulls_by_column` and `nulls_by_row`.
    """
    customers = CUSTOMERS.read(spark, source_dir)
    JobOutputs.of(spark, "mall_summary", output_dir).save_all(
        {
            "first_rows": lambda: head(customers, [KEY]),
            "columns": column_info(customers),
            "statistics": lambda: describe(customers),
            **_build_null_reports(customers),
        }
    )
    bin_counts_df = frequencies.binned_counts(customers, BIN_COUNTS).selectExpr(
        "column_name", "string(bin) as bucket", "lower_edge", "upper_edge", "n"
    )
    gender_counts_df = frequencies.value_counts(
        customers, ["gender"]
    ).withColumnRenamed("value", "bucket")
    return bin_counts_df.unionByName(gender_counts_df, allowMissingColumns=True)


def mall_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ten-bin histograms of customer age, income and spending."""
    return frequencies.histograms(CUSTOMERS.read(spark, source_dir), BIN_COUNTS)


def _build_null_reports(customers: DataFrame) -> dict[str, DataFrame]:
    return {
        "nulls_by_column": missing.nulls_by_column(customers),
        "nulls_by_row": missing.nulls_by_row(customers),
    }


def outlier_distance_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each numeric value's distance beyond the outlier fences, negative for low outliers."""
    return _compute_signed_outlier_scores(CUSTOMERS.read(spark, source_dir))


def _compute_signed_outlier_scores(customers: DataFrame) -> DataFrame:
    return Fences.fit(customers).score(customers, signed=True)


def mall_prepare_regression(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prune, encode, split and scale the customers, returning one row per customer and feature.

    Saves `nulls_by_column`, `nulls_by_row`, `histograms`, `gender_counts` and `outlier_distances`
    for all customers, and `encoded`, `features`, `scaled_features` and `target` by split, with
    their `fields`. Outliers are reported, not removed.
    """
    # Snapshot the CSV extract, which is too slow to re-parse for each of the passes below.
    customers = snapshot(mall_acquire(spark, source_dir, output_dir))
    pruned_df = missing.prune_missing(customers)
    dataset = prepare_dataset(
        add_missing_columns(pruned_df, StructType([customers.schema[TARGET]])),
        KEY,
        TARGET,
    )
    JobOutputs.of(spark, "mall_prepare_regression", output_dir).save_all(
        {
            "outlier_distances": lambda: _compute_signed_outlier_scores(customers),
            "histograms": lambda: frequencies.histograms(customers, BIN_COUNTS),
            "gender_counts": frequencies.value_counts(customers, ["gender"]),
            **_build_null_reports(customers),
            **dataset.tables(),
        }
    )
    return dataset.long_form()


def read_prepared_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the same customers and split as `mall_prepare_regression`, keeping all columns."""
    customers = CUSTOMERS.read(spark, source_dir)
    dense_cols = missing.drop_sparse_columns(customers).drop(KEY).columns
    return split_exact(missing.drop_sparse_rows(customers, names=dense_cols), [KEY])


def split_stable_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split customers roughly 60/20/20 by key hash, so assignments are stable as the table grows."""
    return split_by_hash(CUSTOMERS.read(spark, source_dir).select(KEY), [KEY])


JOBS = (
    mall_summary,
    mall_histograms,
    outlier_distance_signed,
    mall_prepare_regression,
    split_stable_shares,
)
