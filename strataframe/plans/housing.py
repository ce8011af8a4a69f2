"""Shared definitions for the property study: column groups, bins, derived columns and joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from strataframe.functions.arithmetic import ratio, recode, total
from strataframe.functions.bins import Bins
from strataframe.functions.text import split_fixed_width, format_integer_part
from strataframe.operators.filters import filter_by_date_range
from strataframe.operators.grouped import fit_sigma_bands
from strataframe.operators.joins import salted_join, join_lookup
from strataframe.operators.missing import fill_missing_with_constants
from strataframe.operators.rows import latest_per_key
from strataframe.sources.tables import LOOKUPS, PROPERTIES, SALES

TARGET = "logerror"
STUDY_YEAR = (date(2017, 1, 1), date(2017, 12, 31))

# Land use 261 is a single-family house.
IS_SINGLE_FAMILY = "propertylandusetypeid = 261"
HAS_COORDINATES = "latitude is not null and longitude is not null"

# County names by FIPS code. Any other code defaults to the largest county.
COUNTY_NAMES = {6059: "Orange Cnty", 6111: "Ventura Cnty"}
DEFAULT_COUNTY = "Los Angeles Cnty"

# The number of digits in each field of a census block code.
CENSUS_FIELD_WIDTHS = {"state": 1, "county": 3, "tract": 6, "block": 4}

# Errors outside this range are not assigned to a bin.
ERROR_RANGE = (-6.0, 10.0)

# Bin edges for construction decade and for garage size in square feet.
DECADE_BINS = Bins.intervals([0, *range(1920, 2021, 10)])
GARAGE_SIZE_BINS = Bins.intervals([0, 136, 428, 567, 5000])

# In these columns, null means that the property does not have the amenity.
NULL_FILL_VALUES = {
    "airconditioningdesc": "None",
    "heatingorsystemdesc": "None",
    "basementsqft": 0,
    "garagecarcnt": 0,
    "garagetotalsqft": 0,
}

HOUSE_ATTRIBUTES = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
    "fips",
    "lotsizesquarefeet",
    "regionidzip",
)
TAX_MEASURES = (
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
)
AREA_MEASURES = (
    "basementsqft",
    "calculatedfinishedsquarefeet",
    "garagetotalsqft",
    "lotsizesquarefeet",
)
CONTINUOUS_MEASURES = (*AREA_MEASURES, *TAX_MEASURES)
SIZE_AND_TAX_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "finishedsquarefeet12",
    "lotsizesquarefeet",
    "unitcnt",
    *TAX_MEASURES,
)
DESCRIPTION_COLUMNS = (
    "airconditioningdesc",
    "heatingorsystemdesc",
    "propertylandusedesc",
)

# Lookup keys are redundant with their descriptions, and room counts are mostly zero.
UNINFORMATIVE_COLUMNS = (
    "roomcnt",
    *(lookup.first_column for lookup in LOOKUPS.values()),
)

# The two subgroups whose errors are compared with those of all sales.
SUBGROUPS_OF_INTEREST = {"propertylandusedesc": "Condominium", "county": "059"}
PLOT_SAMPLE_ROWS = 10_000
NUM_GARAGE_BINS = 30

CLUSTER_FEATURES = ("lot_by_sqft", "basement_plus_garage", TARGET, "taxamount")
NUM_CLUSTERS = 5
SEGMENT_COUNTS_TO_TRY = range(2, 15)


def with_descriptions(
    properties: DataFrame, source_dir: str, description_cols: Iterable[str]
) -> DataFrame:
    """Join the given description columns from their lookup tables; unmatched type ids get null."""
    enriched_df = properties
    for name in description_cols:
        lookup_df = LOOKUPS[name].read(properties.sparkSession, source_dir)
        enriched_df = join_lookup(
            enriched_df, lookup_df, lookup_df.columns[:1], left_like=properties
        )
    return enriched_df


def read_properties(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns for all properties, joining lookup tables as needed."""
    description_cols = [name for name in columns if name in LOOKUPS]
    properties = PROPERTIES.read(spark, source_dir)
    return with_descriptions(properties, source_dir, description_cols).select(*columns)


def read_sales_with_properties(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Join each sale's log error to the given columns of every property record for its parcel."""
    sales = SALES.read(spark, source_dir).select("parcelid", TARGET)
    properties = read_properties(spark, source_dir, ["parcelid", *columns])
    return salted_join(sales, properties, ["parcelid"]).drop("parcelid")


def read_labeled_sales(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `read_sales_with_properties` that have a non-null log error."""
    return read_sales_with_properties(spark, source_dir, columns).filter(
        col(TARGET).isNotNull()
    )


def filter_to_study_year(sales: DataFrame) -> DataFrame:
    """Keep the sales with a transaction date in the study year."""
    return filter_by_date_range(sales, "transactiondate", *STUDY_YEAR)


def deduplicate_study_sales(sales: DataFrame) -> DataFrame:
    """Keep the latest record per parcel and log error, then filter to the study year.

    Deduplication runs first, so a sale that was recorded again in a later year is excluded.
    """
    return filter_to_study_year(
        latest_per_key(sales, ["parcelid", TARGET], "transactiondate")
    )


def latest_sale_ordering() -> list[Column]:
    """Return sort keys that put the latest sale first, breaking ties by lowest log error."""
    return [-unix_date("transactiondate"), col(TARGET)]


def with_sold_flag(properties: DataFrame, sales: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` indicating whether the property's parcel appears in `sales`."""
    sold_parcels_df = sales.select("parcelid").distinct().withColumn(name, lit(True))
    flagged_df = salted_join(
        properties, sold_parcels_df, ["parcelid"], "left", right_is_unique=True
    )
    return flagged_df.fillna(False, [name])


def fit_error_bins(sales: DataFrame) -> Bins:
    """Fit log error bins for underestimated, accurately estimated and overestimated sales."""
    return fit_sigma_bands(sales, TARGET, *ERROR_RANGE)


def with_error_bin(sales: DataFrame) -> DataFrame:
    """Add `logerror_bin`, based on the mean and standard deviation of the log error in `sales`."""
    return sales.withColumn("logerror_bin", fit_error_bins(sales).label(TARGET))


def fill_null_defaults(properties: DataFrame) -> DataFrame:
    """Fill missing values from `NULL_FILL_VALUES`, skipping columns that are not in the DataFrame."""
    fill_values = {
        name: value
        for name, value in NULL_FILL_VALUES.items()
        if name in properties.columns
    }
    return fill_missing_with_constants(properties, fill_values)


def county_name() -> Column:
    """Map the property's FIPS code to its county name."""
    return recode(col("fips"), COUNTY_NAMES, DEFAULT_COUNTY)


def parse_census_fields() -> dict[str, Column]:
    """Parse `state`, `county`, `tract` and `block` as strings, preserving leading zeros."""
    return split_fixed_width(
        format_integer_part(col("censustractandblock")), CENSUS_FIELD_WIDTHS
    )


def with_space_features(properties: DataFrame) -> DataFrame:
    """Add the ratio of lot size to living area, and the combined basement and garage area."""
    lot_ratio = ratio(col("lotsizesquarefeet"), col("calculatedfinishedsquarefeet"))
    extra_space = total(col("basementsqft"), col("garagetotalsqft"))
    return properties.withColumns(
        {"lot_by_sqft": lot_ratio, "basement_plus_garage": extra_space}
    )
