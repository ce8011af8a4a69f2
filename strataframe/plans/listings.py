"""Parse and preprocess home listings from semicolon-delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strataframe.operators.missing import complete_rows
from strataframe.operators.ranking import with_rank
from strataframe.plans.outputs import JobOutputs
from strataframe.plans.preparation import PreparedDataset, prepare_dataset
from strataframe.sources.delimited import OK, SKIPPED, DelimitedLayout
from strataframe.sources.tables import LISTING_LINES
from strataframe.workspace import snapshot, spread

# `target` is the outcome of the listing.
LAYOUT = DelimitedLayout(
    {
        "area": "double",
        "rooms": "bigint",
        "asking_price": "bigint",
        "days_listed": "bigint",
        "heating": "string",
        "upkeep": "string",
        "target": "string",
    }
)


def _quarantine_invalid_rows(
    parsed_df: DataFrame, outputs: JobOutputs, origin: str = "line_no"
) -> DataFrame:
    is_invalid = col("status") != OK
    status_df = parsed_df.filter(col("status") != SKIPPED)
    status_df = snapshot(status_df.withColumn("line", when(is_invalid, col("line"))))
    outputs.save(
        "bad_lines",
        status_df.filter(is_invalid).selectExpr(origin, "line", "status as reason"),
    )
    return status_df.drop("line")


def _parse_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return LAYOUT.parse(spread(LISTING_LINES.read(spark, source_dir)))


def delimited_scan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each listing line into typed columns, with a validation `status`.

    Empty lines and headers are skipped. Saves `bad_lines` with the raw text and failure reason.
    """
    outputs = JobOutputs.of(spark, "delimited_scan", output_dir)
    return _quarantine_invalid_rows(_parse_listings(spark, source_dir), outputs)


def listing_prepare_classification(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode, split (stratified by class) and scale the complete listings.

    Returns one row per line and feature. Saves `bad_lines` and the `fields` metadata, plus
    `encoded`, `features`, `scaled_features` and `target` partitioned by split.
    """
    outputs = JobOutputs.of(spark, "listing_prepare_classification", output_dir)
    listings = _filter_valid_complete_rows(
        _quarantine_invalid_rows(_parse_listings(spark, source_dir), outputs)
    )
    return _prepare_and_save(listings, "line_no", outputs).long_form()


def prepare_listing_files(
    spark: SparkSession, text_path: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess an exported text file, or a directory of them, for classification.

    Returns one row per listing with its original values, the `_active` indicator of each
    categorical column, its `split` and its `_scaled` numeric features. The files have no key, so a
    surrogate `row_no` is assigned by sorting on the row values; this makes the split independent
    of how the input is partitioned. Saves the same tables as `listing_prepare_classification`.
    """
    outputs = JobOutputs.of(spark, "prepare_listing_files", output_dir)
    complete_df = _filter_valid_complete_rows(
        _quarantine_invalid_rows(LAYOUT.read(spark, text_path), outputs, origin="file")
    )
    sort_columns = [col(name) for name in (*LAYOUT.types, "file", "position")]
    listings = snapshot(
        with_rank(complete_df, [], sort_columns, "row_no").drop("file", "position")
    )
    prepared = _prepare_and_save(listings, "row_no", outputs)
    return listings.join(prepared.short_form(), "row_no").drop("row_no")


def _filter_valid_complete_rows(status_df: DataFrame) -> DataFrame:
    return complete_rows(status_df.filter(col("status") == OK).drop("status"))


def _prepare_and_save(
    listings: DataFrame, key: str, outputs: JobOutputs
) -> PreparedDataset:
    prepared = prepare_dataset(listings, key, "target", stratify=["target"])
    outputs.save_all(prepared.tables())
    return prepared


JOBS = (delimited_scan, listing_prepare_classification, prepare_listing_files)
