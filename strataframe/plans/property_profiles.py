"""Data profiling jobs over the full property table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strataframe.operators import frequencies, missing, profile, rows
from strataframe.operators.binned_ranks import estimate_spearman
from strataframe.operators.schema import mark_discrete
from strataframe.plans import housing
from strataframe.plans.property_cleaning import DISCRETE_NUMERIC_COLUMNS
from strataframe.sources.tables import CUSTOMERS, FLOWERS, PROPERTIES, SALES

TEXT_COLUMNS = (
    "propertycountylandusecode",
    "propertyzoningdesc",
    "propertylandusedesc",
)
COUNT_LIKE_COLUMNS = (
    "basementsqft",
    "bathroomcnt",
    "bedroomcnt",
    "garagecarcnt",
    "garagetotalsqft",
    "unitcnt",
    "yearbuilt",
)


def head_transposed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first five properties by id, transposed to one row per column."""
    return rows.head_transposed(PROPERTIES.read(spark, source_dir), ["id"])


def column_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each property column's type, role in the study and number of values."""
    return profile.column_info(
        mark_discrete(PROPERTIES.read(spark, source_dir), DISCRETE_NUMERIC_COLUMNS)
    )


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute moments, min, max and exact quartiles for each numeric property column."""
    return profile.describe(PROPERTIES.read(spark, source_dir))


def approx_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate `describe_numeric` in a single pass, with quartile rank error within 0.1%."""
    return profile.describe(PROPERTIES.read(spark, source_dir), exact=False)


def nulls_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing values per property column, flagging columns that are over 75% missing."""
    return missing.nulls_by_column(PROPERTIES.read(spark, source_dir))


def nulls_by_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count properties by number of missing values, flagging groups that are over 50% missing."""
    return missing.nulls_by_row(PROPERTIES.read(spark, source_dir))


def table_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shape and overall null rate of each main source table."""
    rates = []
    for table in (PROPERTIES, SALES, CUSTOMERS, FLOWERS):
        rate = missing.null_rate(table.read(spark, source_dir))
        rates.append(rate.select(lit(table.name).alias("table_name"), "*"))
    return reduce(DataFrame.union, rates)


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each use code, zoning description and land use, and rank them by frequency."""
    text_df = housing.read_properties(spark, source_dir, TEXT_COLUMNS)
    return frequencies.rank_by_frequency(
        frequencies.value_counts(text_df, TEXT_COLUMNS)
    )


def garage_size_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and rank garage areas by frequency, to identify standard sizes for binning."""
    garages = PROPERTIES.read(spark, source_dir, "garagetotalsqft > 0")
    counts = frequencies.value_counts(garages, ["garagetotalsqft"], "double")
    ranked_df = frequencies.rank_by_frequency(counts)
    return ranked_df.selectExpr("value as garagetotalsqft", "n", "frequency_rank")


def histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ten-bin histograms of the size and tax measures, and a finer one of garage area."""
    garage_area = expr("if(garagetotalsqft > 0, garagetotalsqft, null)")
    properties = PROPERTIES.read(spark, source_dir).withColumn(
        "garagetotalsqft", garage_area
    )
    bins = dict.fromkeys(housing.SIZE_AND_TAX_MEASURES, 10)
    return frequencies.histograms(
        properties, {**bins, "garagetotalsqft": housing.NUM_GARAGE_BINS}
    )


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct values of the count-like property columns, including nulls."""
    return frequencies.distinct_values(
        PROPERTIES.read(spark, source_dir), COUNT_LIKE_COLUMNS
    )


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact distinct count of each property column."""
    return frequencies.distinct_counts(
        PROPERTIES.read(spark, source_dir), list(PROPERTIES.types)
    )


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate `distinct_counts` to within a few percent in one pass, shuffling only sketches."""
    properties = PROPERTIES.read(spark, source_dir)
    return frequencies.estimate_distinct_counts(properties, properties.columns)


def approx_spearman(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate pairwise Spearman correlations of the size and tax measures, to within 0.02."""
    measures = sorted(housing.SIZE_AND_TAX_MEASURES)
    return estimate_spearman(PROPERTIES.read(spark, source_dir), measures)


JOBS = (
    head_transposed,
    column_roles,
    describe_numeric,
    approx_describe,
    nulls_by_column,
    nulls_by_row,
    table_null_rates,
    value_counts,
    garage_size_counts,
    histograms,
    distinct_values,
    distinct_counts,
    approx_distinct_counts,
    approx_spearman,
)
