"""Feature engineering on the full property table: pruning, encoding, binning, splitting, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strataframe.operators import missing
from strataframe.operators.encoding import OneHotEncoder
from strataframe.operators.scaling import Scaler, column_ranges
from strataframe.operators.schema import (
    resolve_fields,
    drop_columns,
    add_missing_columns,
)
from strataframe.operators.splits import split_exact
from strataframe.plans import housing
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.tables import PROPERTIES, SALES
from strataframe.workspace import snapshot, spread

ENCODED_COLUMNS = (
    "propertycountylandusecode",
    "heatingorsystemdesc",
    "propertylandusedesc",
)
MIN_MAX_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
)


def prune_missing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop uninformative columns, sparse columns and sparse rows from the properties.

    Sparse columns are restored as nulls in the result to keep its schema stable. The saved
    `pruned` table omits them.
    """
    candidates_df = drop_columns(
        PROPERTIES.read(spark, source_dir), housing.UNINFORMATIVE_COLUMNS
    )
    outputs = JobOutputs.of(spark, "prune_missing", output_dir)
    pruned_df = outputs.save("pruned", missing.prune_missing(candidates_df))
    columns_kept = lit(len(resolve_fields(pruned_df))).alias("columns_kept")
    return add_missing_columns(pruned_df, candidates_df.schema).select(
        *candidates_df.columns, columns_kept
    )


def one_hot_encode(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode use code, heating and land use, and return the indicators as strings.

    Saves the wide table in column blocks: `encoded` holds all other property columns and the first
    block of indicators, while `encoded_2` onwards hold the id and the remaining blocks. `fields`
    maps each indicator to its block and column.
    """
    properties = PROPERTIES.read(spark, source_dir)
    enriched_df = housing.with_descriptions(properties, source_dir, ENCODED_COLUMNS[1:])
    encoder = OneHotEncoder.fit(enriched_df, ENCODED_COLUMNS)
    encoded_blocks = encoder.blocks(
        "encoded", encoder.placed(spread(enriched_df)), ["id"]
    )
    outputs = JobOutputs.of(spark, "one_hot_encode", output_dir)
    outputs.save_all({**encoded_blocks, "fields": encoder.field_table()})
    return encoder.spell(enriched_df, ["id"])


def decade_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin properties by construction decade and garage size, returning bin labels and numbers."""
    return PROPERTIES.read(spark, source_dir).select(
        "id",
        housing.DECADE_BINS.label("yearbuilt").alias("decade"),
        housing.DECADE_BINS.number("yearbuilt").alias("decade_no"),
        housing.GARAGE_SIZE_BINS.label("garagetotalsqft").alias("garage_bin"),
        housing.GARAGE_SIZE_BINS.number("garagetotalsqft").alias("garage_no"),
    )


def split_stratified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the properties exactly 60/20/20, stratified by zip."""
    properties = housing.read_properties(spark, source_dir, ["id", "regionidzip"])
    return split_exact(properties, ["id"], stratify=["regionidzip"])


def min_max_fit_apply(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit min-max scaling of five measures on properties sold in 2017, then scale all properties.

    Saves the `ranges`, from which `Scaler.from_ranges` can rebuild the scaler.
    """
    properties = housing.read_properties(
        spark, source_dir, ["id", "parcelid", *MIN_MAX_MEASURES]
    )
    sales = housing.filter_to_study_year(SALES.read(spark, source_dir))
    flagged_df = housing.with_sold_flag(properties, sales, "fitted")
    flagged_df = snapshot(flagged_df.select("id", "fitted", *MIN_MAX_MEASURES))
    outputs = JobOutputs.of(spark, "min_max_fit_apply", output_dir)
    ranges = outputs.save(
        "ranges", column_ranges(flagged_df.filter("fitted"), MIN_MAX_MEASURES)
    )
    return Scaler.from_ranges(ranges).transform(flagged_df)


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each property's lot ratio and basement-plus-garage area, with z-scores.

    Also includes the z-score of the tax amount.
    """
    features = ["lot_by_sqft", "basement_plus_garage", "taxamount"]
    features_df = housing.with_space_features(
        PROPERTIES.read(spark, source_dir)
    ).select("id", *features)
    return (
        Scaler.fit_standard(features_df, features)
        .transform(features_df, suffix="_z")
        .drop("taxamount")
    )


JOBS = (
    prune_missing,
    one_hot_encode,
    decade_bins,
    split_stratified,
    min_max_fit_apply,
    standard_scale,
)
