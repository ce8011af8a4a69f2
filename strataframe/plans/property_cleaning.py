"""Clean the extract down to one complete row per sold property, and audit it for outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from strataframe.functions.arithmetic import antilog
from strataframe.operators import missing
from strataframe.operators.filters import filter_by_values, filter_by_comparison
from strataframe.operators.frequencies import value_counts
from strataframe.operators.outliers import (
    Fences,
    count_outliers,
    describe_distances,
    filter_outlier_rows,
)
from strataframe.operators.profile import get_column_roles, summarize
from strataframe.operators.rows import first_per_key
from strataframe.operators.schema import (
    drop_columns,
    mark_discrete,
    add_missing_columns,
)
from strataframe.plans import housing
from strataframe.plans.extracts import GEOLOCATED_SALES, extract_geolocated
from strataframe.plans.outputs import JobOutputs
from strataframe.workspace import materialize_stats, snapshot

STUDY_NAME = "property_study_run"

# Increment whenever a stage of the study changes, to invalidate the saved stages.
STUDY_REVISION = 2

# Columns that are redundant or not used by the study.
UNUSED_COLUMNS = (
    "airconditioningtypeid",
    "buildingqualitytypeid",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "regionidcity",
    "regionidcounty",
    "regionidneighborhood",
    "roomcnt",
    "unitcnt",
    "assessmentyear",
    "transactiondate",
)

# Rarely populated. If they are populated enough to survive pruning they count towards row
# completeness, but they are always excluded from the output schema.
SPARSE_COLUMNS = tuple(
    prefix + suffix
    for prefix in ("architecturalstyle", "buildingclass", "story", "typeconstruction")
    for suffix in ("typeid", "desc")
)

# Numeric columns that the study treats as categorical.
DISCRETE_NUMERIC_COLUMNS = (
    "id",
    "parcelid",
    "bathroomcnt",
    "bedroomcnt",
    "fips",
    "garagecarcnt",
    "latitude",
    "longitude",
    "rawcensustractandblock",
    "regionidzip",
    "yearbuilt",
    "censustractandblock",
)

# Land use types of single-household homes.
SINGLE_UNIT_LAND_USES = ("Single Family Residential", "Condominium")


def get_latest_sale_per_property(extract_df: DataFrame) -> DataFrame:
    """Deduplicate by property id, keeping the latest sale."""
    return first_per_key(extract_df, ["id"], housing.latest_sale_ordering())


def derive_columns(extract_df: DataFrame) -> DataFrame:
    """Return each property's latest sale, with its county name and parsed census fields.

    Materialize the result before applying `housing.with_error_bin`, so that deduplication runs
    only once.
    """
    derived_columns = {"fips": housing.county_name(), **housing.parse_census_fields()}
    # Drop unused columns up front, except the transaction date, which deduplication needs.
    projected_df = drop_columns(
        extract_df, [name for name in UNUSED_COLUMNS if name != "transactiondate"]
    )
    latest_df = get_latest_sale_per_property(projected_df).drop("transactiondate")
    return mark_discrete(
        housing.fill_null_defaults(latest_df).withColumns(derived_columns),
        DISCRETE_NUMERIC_COLUMNS,
    )


def drop_incomplete_data(
    derived_df: DataFrame, null_report: DataFrame | None = None
) -> DataFrame:
    """Drop mostly missing columns, then incomplete rows, and add the `error` as a price ratio.

    Pass a precomputed `nulls_by_column` result as `null_report` to avoid recounting nulls.
    """
    if null_report is None:
        pruned_df = missing.drop_mostly_missing_columns(derived_df)
    else:
        pruned_df = missing.drop_flagged_columns(derived_df, null_report)
    complete_df = missing.complete_rows(pruned_df)
    log_error = (
        col(housing.TARGET) if housing.TARGET in complete_df.columns else lit(None)
    )
    return complete_df.withColumn("error", antilog(log_error))


def conform_to_output_schema(
    clean_df: DataFrame, derived_schema: StructType
) -> DataFrame:
    """Conform the cleaned data to a fixed schema, restoring dropped columns as nulls."""
    base_columns = [name for name in derived_schema.names if name not in SPARSE_COLUMNS]
    added_columns = [
        name for name in clean_df.columns if name not in derived_schema.names
    ]
    return add_missing_columns(clean_df, derived_schema).select(
        *base_columns, *added_columns
    )


def fingerprint_study_inputs(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Return the input fingerprints and revision that form the cache key of the saved stages."""
    return {**GEOLOCATED_SALES.inputs(spark, source_dir), "study": str(STUDY_REVISION)}


def _load_derived(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Load or build the `derived` stage, which is shared by jobs with the same `output_dir`."""

    def build() -> DataFrame:
        return derive_columns(extract_geolocated(spark, source_dir, output_dir))

    if output_dir is None:
        return housing.with_error_bin(snapshot(build()))
    stage_table = JobOutputs.of(spark, STUDY_NAME, output_dir).table("derived")
    return housing.with_error_bin(
        stage_table.reuse_or_build(build, fingerprint_study_inputs(spark, source_dir))
    )


def load_clean_properties(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Return the same rows as `property_clean` without saving its reports."""
    derived_df = _load_derived(spark, source_dir, output_dir)
    return conform_to_output_schema(drop_incomplete_data(derived_df), derived_df.schema)


def property_clean(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one complete row per sold property.

    Adds the county, census fields, error bin and error ratio. Saves `nulls_before`, `nulls_after`
    and `column_roles`.
    """
    derived_df = _load_derived(spark, source_dir, output_dir)
    outputs = JobOutputs.of(spark, "property_clean", output_dir)
    clean_df = drop_incomplete_data(
        derived_df, outputs.save("nulls_before", missing.nulls_by_column(derived_df))
    )
    outputs.save_all(
        {
            "nulls_after": missing.nulls_by_column(clean_df),
            "column_roles": get_column_roles(clean_df),
        }
    )
    return conform_to_output_schema(clean_df, derived_df.schema)


def property_outlier_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return single-unit home sales with size or tax outliers, and their distances from the fences.

    Sparse columns and rows are pruned first. Saves `mostly_missing_columns`, `mostly_empty_rows`,
    `land_uses` and `distances`.
    """
    extract_df = extract_geolocated(spark, source_dir, output_dir)
    non_null_counts = materialize_stats(missing.count_non_nulls(extract_df))
    candidates_df = drop_columns(extract_df, housing.UNINFORMATIVE_COLUMNS)
    pruned_df = missing.drop_sparse_rows(
        missing.drop_sparse_columns(candidates_df, counts=non_null_counts)
    )
    measures = housing.SIZE_AND_TAX_MEASURES
    land_use_column = "propertylandusedesc"
    required_columns = ["id", housing.TARGET, "parcelid", *measures, land_use_column]
    pruned_df = snapshot(
        add_missing_columns(pruned_df, extract_df.schema).select(*required_columns)
    )
    homes = filter_by_values(pruned_df, land_use_column, SINGLE_UNIT_LAND_USES).drop(
        land_use_column
    )
    single_units = filter_by_comparison(homes, "unitcnt", "<", 2)
    outliers = snapshot(
        filter_outlier_rows(Fences.fit(single_units, measures).score(single_units))
    )
    JobOutputs.of(spark, "property_outlier_audit", output_dir).save_all(
        {
            "mostly_missing_columns": missing.build_null_report(non_null_counts).filter(
                "over_limit"
            ),
            "mostly_empty_rows": missing.nulls_by_row(extract_df).filter("over_limit"),
            "land_uses": value_counts(pruned_df, [land_use_column]),
            "distances": lambda: describe_distances(outliers),
        }
    )
    return outliers


def clean_property_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the cleaned properties for comparison with `extract_summary`."""
    return summarize(load_clean_properties(spark, source_dir, output_dir))


def clean_property_outliers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute IQR fences and outlier counts for the cleaned houses and condominiums."""
    clean_df = load_clean_properties(spark, source_dir, output_dir)
    measures = [
        name for name in housing.SIZE_AND_TAX_MEASURES if name in clean_df.columns
    ]
    homes = filter_by_values(clean_df, "propertylandusedesc", SINGLE_UNIT_LAND_USES)
    return count_outliers(snapshot(homes.select(*measures)), measures)


JOBS = (
    property_clean,
    property_outlier_audit,
    clean_property_summary,
    clean_property_outliers,
)
