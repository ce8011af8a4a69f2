"""Extracts: queries over the source tables that are materialized once and reused by later runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strataframe import files
from strataframe.operators.joins import salted_join
from strataframe.operators.missing import nulls_by_row
from strataframe.operators.profile import summarize
from strataframe.operators.rows import head
from strataframe.operators.schema import clear_row_key
from strataframe.plans import housing
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import (
    CUSTOMERS,
    LOOKUPS,
    PROPERTIES,
    SALES,
    SourceTable,
    fingerprint_source_tables,
)
from strataframe.workspace import get_shared_dir


@dataclass(frozen=True)
class Extract:
    """A named, cached query. Increment `revision` whenever `build` changes to invalidate the cache."""

    name: str
    sources: Sequence[SourceTable]
    build: Callable[[SparkSession, str], DataFrame]
    file_format: str = "parquet"
    revision: int = 1

    def load(
        self, spark: SparkSession, source_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        """Read the cached extract, building it first if it is missing, incomplete or stale.

        Extracts are stored in `<output_dir>/extracts`, or under the shared directory by default.
        Each extract is cached separately for each source directory.
        """
        dir_name = f"{self.name}-{files.short_hash(files.get_qualified_uri(spark, source_dir))}"
        path = files.join_path(
            output_dir or get_shared_dir(spark), "extracts", dir_name
        )
        return SavedTable(spark, path, self.file_format).reuse_or_build(
            lambda: self.build(spark, source_dir), self.inputs(spark, source_dir)
        )

    def inputs(self, spark: SparkSession, source_dir: str) -> dict[str, str]:
        """Return the fingerprint of the extract's inputs, computed from file listings only.

        Missing sources are ignored, so a cached extract stays valid after its sources are deleted.
        """
        return {
            "extract": f"{self.name}:{self.revision}",
            "source": files.get_qualified_uri(spark, source_dir),
            **fingerprint_source_tables(spark, source_dir, self.sources),
        }


def _build_house_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    houses = PROPERTIES.read(spark, source_dir).filter(housing.IS_SINGLE_FAMILY)
    sales = housing.filter_to_study_year(SALES.read(spark, source_dir)).select(
        "parcelid"
    )
    attributes_df = houses.select("parcelid", *housing.HOUSE_ATTRIBUTES)
    return salted_join(attributes_df, sales, ["parcelid"]).drop("parcelid")


def _build_sales_with_descriptions(
    spark: SparkSession, source_dir: str, wanted: str
) -> DataFrame:
    # A resold property has multiple rows after the join, so its id is no longer a unique row key.
    properties = clear_row_key(PROPERTIES.read(spark, source_dir, wanted))
    sales = SALES.read(spark, source_dir)
    deduplicated_df = housing.deduplicate_study_sales(sales)
    joined_df = salted_join(deduplicated_df, properties, ["parcelid"], left_like=sales)
    joined_df = joined_df.selectExpr(
        *properties.columns, housing.TARGET, "transactiondate"
    )
    return housing.with_descriptions(joined_df, source_dir, LOOKUPS)


_ALL_HOUSING_TABLES = (PROPERTIES, SALES, *LOOKUPS.values())

HOUSE_SALES = Extract("house_sales", (PROPERTIES, SALES), _build_house_sales, "csv")
HOUSE_SALES_WITH_DESCRIPTIONS = Extract(
    "described_house_sales",
    _ALL_HOUSING_TABLES,
    partial(_build_sales_with_descriptions, wanted=housing.IS_SINGLE_FAMILY),
)
GEOLOCATED_SALES = Extract(
    "geolocated_sales",
    _ALL_HOUSING_TABLES,
    partial(_build_sales_with_descriptions, wanted=housing.HAS_COORDINATES),
)
CUSTOMERS_EXTRACT = Extract("customers", (CUSTOMERS,), CUSTOMERS.read, "csv")


def extract_single_family_narrow(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return eight property attributes for each 2017 single-family house sale, cached as CSV.

    Sales are not deduplicated: a sale that was recorded twice produces two rows.
    """
    return HOUSE_SALES.load(spark, source_dir, output_dir)


def extract_single_family_enriched(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated 2017 single-family house sales with all attributes and descriptions."""
    return HOUSE_SALES_WITH_DESCRIPTIONS.load(spark, source_dir, output_dir)


def extract_geolocated(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated 2017 sales of properties with coordinates, the property study's input."""
    return GEOLOCATED_SALES.load(spark, source_dir, output_dir)


def extract_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the geolocated extract: type, missing values and summary statistics.

    Saves `first_rows`, `nulls_by_row` and `mostly_empty_rows`.
    """
    extract_df = extract_geolocated(spark, source_dir, output_dir)
    outputs = JobOutputs.of(spark, "extract_summary", output_dir)
    saved_reports = outputs.save_all(
        {
            "first_rows": lambda: head(extract_df, ["id", housing.TARGET]),
            "nulls_by_row": nulls_by_row(extract_df),
        }
    )
    outputs.save(
        "mostly_empty_rows", saved_reports["nulls_by_row"].filter("over_limit")
    )
    return summarize(extract_df)


def mall_acquire(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all customers, unchanged, from a cached CSV extract."""
    return CUSTOMERS_EXTRACT.load(spark, source_dir, output_dir)


JOBS = (
    extract_single_family_narrow,
    extract_single_family_enriched,
    extract_geolocated,
    extract_summary,
    mall_acquire,
)
