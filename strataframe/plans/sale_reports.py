"""Reports on sales joined to properties: record-level outputs, samples and log error summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, min_by

from strataframe.functions.arithmetic import antilog
from strataframe.operators.filters import filter_not_missing
from strataframe.operators.grouped import group_means, grouped_range
from strataframe.operators.joins import full_outer_join, salted_join, join_lookup
from strataframe.operators.profile import describe
from strataframe.operators.quantiles import column_quantiles
from strataframe.operators.rows import first_per_key, sample_rows
from strataframe.operators.schema import rename_columns
from strataframe.plans import housing
from strataframe.plans.housing import TARGET
from strataframe.sources.tables import PROPERTIES, SALES
from strataframe.workspace import materialize_stats, snapshot

_ERROR_RANGE_RENAMES = {
    "min_value": "min_logerror",
    "max_value": "max_logerror",
    "value_range": "logerror_range",
}


def parcels_with_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join property records to sales on `parcelid`, flagging matched rows as `sold`."""
    columns = ["id", "parcelid", "regionidzip", "taxvaluedollarcnt"]
    properties = housing.read_properties(spark, source_dir, columns)
    sales = SALES.read(spark, source_dir).drop("loaddate").withColumn("sold", lit(True))
    return salted_join(properties, sales, ["parcelid"], "left").fillna(False, ["sold"])


def align_on_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate properties and sales by parcel, then full outer join the results."""
    property_stats = (
        PROPERTIES.read(spark, source_dir)
        .groupBy("parcelid")
        .agg(
            count("*").alias("property_rows"),
            min_by("taxvaluedollarcnt", "id").alias("taxvaluedollarcnt"),
        )
    )
    sale_stats = (
        SALES.read(spark, source_dir)
        .groupBy("parcelid")
        .agg(count("*").alias("sale_rows"), F.max("transactiondate").alias("last_sale"))
    )
    return full_outer_join(property_stats, sale_stats, ["parcelid"])


def first_sale_per_parcel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each parcel's earliest loaded sale, breaking ties by sale date, then log error."""
    ordering = [col("loaddate"), col("transactiondate"), col(TARGET)]
    return first_per_key(SALES.read(spark, source_dir), ["parcelid"], ordering)


def scatter_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 distinct sales to plot measures against log error.

    Only the key columns are sampled; the measures are joined to the sampled keys afterwards.
    """
    keys = ["id", TARGET]
    measures = housing.CONTINUOUS_MEASURES
    sales = SALES.read(spark, source_dir, f"{TARGET} is not null").select(
        "parcelid", TARGET
    )
    properties = PROPERTIES.read(spark, source_dir)
    property_keys = properties.select("id", "parcelid")
    population = salted_join(
        sales.distinct(), property_keys, ["parcelid"], left_like=sales
    )
    sampled_keys = materialize_stats(
        sample_rows(snapshot(population.select(*keys)), keys, housing.PLOT_SAMPLE_ROWS)
    )
    return join_lookup(properties, sampled_keys, ["id"], "inner").select(
        *keys, *measures
    )


def describe_error_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the moments, min, max and exact quartiles of log error per ZIP code."""
    sales = housing.read_labeled_sales(spark, source_dir, ["regionidzip"])
    sales = snapshot(filter_not_missing(sales, ["regionidzip"]))
    return describe(sales, [TARGET], ["regionidzip"]).drop("column_name")


def county_error_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact log error percentiles per county, including the tails beyond the quartiles."""
    sales = housing.read_labeled_sales(spark, source_dir, ["fips"])
    errors = snapshot(sales.select(housing.county_name().alias("county_name"), TARGET))
    probabilities = {
        f"p{percent:02d}": percent / 100 for percent in (1, 5, 25, 50, 75, 95, 99)
    }
    return column_quantiles(errors, [TARGET], probabilities, ["county_name"]).drop(
        "column_name"
    )


def county_error_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count properties by county and by the error bin of their latest 2017 sale."""
    sales = housing.deduplicate_study_sales(
        SALES.read(spark, source_dir, f"{TARGET} is not null")
    )
    latest_sales = first_per_key(sales, ["parcelid"], housing.latest_sale_ordering())
    properties = housing.read_properties(spark, source_dir, ["parcelid", "fips"])
    sold_properties = salted_join(
        properties, latest_sales, ["parcelid"], right_is_unique=True
    )
    errors = snapshot(
        sold_properties.select(housing.county_name().alias("county_name"), TARGET)
    )
    report = grouped_range(
        housing.with_error_bin(errors), TARGET, ["county_name", "logerror_bin"]
    )
    return rename_columns(report, _ERROR_RANGE_RENAMES)


def property_grouped_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute min and max log error by error bin, ZIP code, decade, garage, heating and rooms."""
    feature_columns = ["heatingorsystemdesc", "bathroomcnt", "bedroomcnt"]
    sales = housing.read_labeled_sales(
        spark,
        source_dir,
        ["regionidzip", "yearbuilt", "garagetotalsqft", *feature_columns],
    )
    binned = housing.with_error_bin(
        snapshot(housing.fill_null_defaults(sales))
    ).withColumns(
        {
            "decade": housing.DECADE_BINS.label("yearbuilt"),
            "garage_bin": housing.GARAGE_SIZE_BINS.label("garagetotalsqft"),
        }
    )
    group_columns = [
        "logerror_bin",
        "regionidzip",
        "decade",
        "garage_bin",
        *feature_columns,
    ]
    report = rename_columns(
        grouped_range(binned, TARGET, group_columns), _ERROR_RANGE_RENAMES
    )
    return report.drop("logerror_range")


def group_means_sigma_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean log error per cooling, heating and land use type, with the three-sigma range."""
    categories = housing.DESCRIPTION_COLUMNS
    sales = housing.fill_null_defaults(
        housing.read_labeled_sales(spark, source_dir, categories)
    )
    return group_means(sales, TARGET, categories)


def tract_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the sale count, distinct block count and error statistics per census tract."""
    sales = housing.read_labeled_sales(spark, source_dir, ["censustractandblock"])
    return (
        filter_not_missing(sales, ["censustractandblock"])
        .withColumns(housing.parse_census_fields())
        .groupBy("state", "county", "tract")
        .agg(
            count("*").alias("n"),
            count_distinct("block").alias("blocks"),
            avg(TARGET).alias("mean_logerror"),
            F.min(TARGET).alias("min_logerror"),
            F.max(TARGET).alias("max_logerror"),
            avg(antilog(col(TARGET))).alias("mean_error"),
        )
    )


JOBS = (
    parcels_with_sales,
    align_on_key,
    first_sale_per_parcel,
    scatter_sample,
    describe_error_by_zip,
    county_error_percentiles,
    county_error_bands,
    property_grouped_range,
    group_means_sigma_range,
    tract_error_summary,
)
