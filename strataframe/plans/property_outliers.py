"""Outlier detection jobs over the full property table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataframe.operators import outliers
from strataframe.operators.filters import filter_not_missing
from strataframe.plans.housing import SIZE_AND_TAX_MEASURES
from strataframe.sources.tables import PROPERTIES

ZIP_MEASURES = (
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
)


def iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact IQR fences and outlier counts for the size and tax measures."""
    return outliers.count_outliers(
        PROPERTIES.read(spark, source_dir), SIZE_AND_TAX_MEASURES
    )


def approx_outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-county fences from approximate quartiles, with exact counts outside them."""
    properties = filter_not_missing(PROPERTIES.read(spark, source_dir), ["fips"])
    counts = outliers.count_outliers(
        properties, SIZE_AND_TAX_MEASURES, ["fips"], exact=False
    )
    return counts.drop("iqr")


def outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize outlier distances from the IQR fences for each size and tax measure."""
    properties = PROPERTIES.read(spark, source_dir)
    fences = outliers.Fences.fit(properties, SIZE_AND_TAX_MEASURES)
    return outliers.describe_distances(fences.score(properties))


def zip_outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size and tax values that are outliers within their zip."""
    properties = filter_not_missing(PROPERTIES.read(spark, source_dir), ["regionidzip"])
    outliers_df = outliers.find_outlier_values(
        properties, ["id"], ZIP_MEASURES, ["regionidzip"]
    )
    return outliers_df.withColumnRenamed("column_name", "measure").select(
        "id",
        "measure",
        "regionidzip",
        "value",
        "lower_fence",
        "upper_fence",
        "distance",
    )


JOBS = (iqr_fences, approx_outlier_counts, outlier_summary, zip_outlier_rows)
