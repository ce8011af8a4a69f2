"""Correlations, significance tests and density estimates of log error over all recorded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strataframe.operators import correlation, significance
from strataframe.operators.density import subgroup_density_curves, density_curves
from strataframe.operators.grouped import SIGMA_LABELS, melt_measure_by_level
from strataframe.operators.rank_correlation import spearman_tests
from strataframe.operators.reshape import melt
from strataframe.operators.schema import rename_columns
from strataframe.plans import housing
from strataframe.plans.housing import CONTINUOUS_MEASURES, TARGET
from strataframe.workspace import snapshot

RANKED_MEASURES = ("calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxamount")
CODED_CATEGORIES = (
    "bathroomcnt",
    "bedroomcnt",
    "airconditioningtypeid",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
    "fips",
)


def pearson_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the continuous measures and log error."""
    sales = housing.fill_null_defaults(
        housing.read_sales_with_properties(spark, source_dir, CONTINUOUS_MEASURES)
    )
    return correlation.pearson_matrix(sales, sorted(sales.columns))


def target_line_fits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a least-squares regression of log error on each continuous measure."""
    sales = housing.fill_null_defaults(
        housing.read_labeled_sales(spark, source_dir, CONTINUOUS_MEASURES)
    )
    return correlation.regress_target_on_features(sales, CONTINUOUS_MEASURES, TARGET)


def sale_spearman_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run exact Spearman rank correlation tests among log error, living area, lot size and tax."""
    sales = housing.read_sales_with_properties(spark, source_dir, RANKED_MEASURES)
    return spearman_tests(sales, sorted(sales.columns)).drop("df")


def levene_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Levene's test for equal log error variance on each pair of land use types."""
    errors = snapshot(
        _read_errors_by_category(spark, source_dir, "propertylandusetypeid")
    )
    return significance.levene_tests(errors)


def welch_t_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Welch's t-test (unequal variances) on mean log error for each pair of ZIP codes."""
    results = significance.t_tests(
        _read_errors_by_category(spark, source_dir, "regionidzip"), pooled=False
    )
    return rename_columns(results, {"level_a": "zip_a", "level_b": "zip_b"})


def _read_errors_by_category(
    spark: SparkSession, source_dir: str, category: str
) -> DataFrame:
    sales = housing.read_labeled_sales(spark, source_dir, [category])
    return melt_measure_by_level(sales, TARGET, [category], "bigint").drop("category")


def category_test_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare mean log error between each pair of levels in seven property categories."""
    sales = housing.read_labeled_sales(
        spark, source_dir, [*CODED_CATEGORIES, "yearbuilt"]
    )
    decade = housing.DECADE_BINS.upper_edge("yearbuilt")
    sales = snapshot(sales.withColumn("decade", decade).drop("yearbuilt"))
    long_df = melt_measure_by_level(
        sales, TARGET, [*CODED_CATEGORIES, "decade"], "double"
    )
    return significance.compare_level_means(long_df, ["category"])


def band_test_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each measure's mean between underestimated, accurate and overestimated sales."""
    sales = housing.fill_null_defaults(
        housing.read_labeled_sales(spark, source_dir, CONTINUOUS_MEASURES)
    )
    bins_by_measure = dict.fromkeys(sales.columns, SIGMA_LABELS)
    levels = significance.build_levels_table(spark, "measure", bins_by_measure)
    long_df = _melt_measures_by_error_bin(sales).withColumnRenamed(
        "logerror_bin", "level"
    )
    return significance.compare_level_means(long_df, ["measure"], levels=levels)


def approx_density_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the density curve of each measure per error bin, to within 1% of its height."""
    long_df = _melt_measures_by_error_bin(
        housing.read_labeled_sales(spark, source_dir, CONTINUOUS_MEASURES)
    )
    return density_curves(long_df, ["measure", "logerror_bin"], exact=False).drop(
        "mean"
    )


def _melt_measures_by_error_bin(sales: DataFrame) -> DataFrame:
    binned = housing.with_error_bin(snapshot(sales)).filter("logerror_bin is not null")
    return melt(binned, sales.columns, ["logerror_bin"], into=("measure", "value"))


def subgroup_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the mean log error of each land use type and census county against the overall mean."""
    errors = _read_errors_with_land_use_and_county(spark, source_dir)
    return significance.subgroup_tests(
        errors, TARGET, ["propertylandusedesc", "county"]
    )


def density_vs_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute log error density curves for condominiums, county 059 and all sales."""
    subgroup_filters = {
        level: col(name) == level
        for name, level in housing.SUBGROUPS_OF_INTEREST.items()
    }
    errors = snapshot(_read_errors_with_land_use_and_county(spark, source_dir))
    return subgroup_density_curves(errors, TARGET, subgroup_filters)


def _read_errors_with_land_use_and_county(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    columns = ["propertylandusedesc", "censustractandblock"]
    sales = housing.read_labeled_sales(spark, source_dir, columns)
    county = housing.parse_census_fields()["county"].alias("county")
    return sales.select(TARGET, "propertylandusedesc", county)


JOBS = (
    pearson_matrix,
    target_line_fits,
    sale_spearman_tests,
    levene_tests,
    welch_t_tests,
    category_test_sweep,
    band_test_sweep,
    approx_density_sweep,
    subgroup_tests,
    density_vs_population,
)
