"""Clustering jobs over the full sales and property tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strataframe.operators.clustering.categorical import cluster_categories
from strataframe.operators.clustering.kmeans import fit_kmeans, sweep_kmeans
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.clustering.per_group import cluster_within_groups
from strataframe.operators.clustering.reports import cluster_summary, inertia_curve
from strataframe.operators.missing import complete_rows
from strataframe.operators.scaling import Scaler, min_max_within_groups
from strataframe.operators.schema import rename_columns
from strataframe.operators.significance import compare_level_means
from strataframe.plans import housing
from strataframe.plans.housing import NUM_CLUSTERS, TARGET
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.tables import PROPERTIES, SALES
from strataframe.workspace import run_concurrently, snapshot

FEATURE_GROUPS = {
    "locale": ("latitude", "longitude", "county", "tract"),
    "tax": housing.TAX_MEASURES,
    "sizing": (
        "bathroomcnt",
        "bedroomcnt",
        "calculatedfinishedsquarefeet",
        "lotsizesquarefeet",
        "basementsqft",
        "garagetotalsqft",
    ),
}
CLUSTERS_PER_ZIP = 3


def load_sale_features(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, Scaler]:
    """Return the sales with no missing clustering features and a standard scaler fitted on them."""
    joined_df = housing.read_sales_with_properties(
        spark, source_dir, ["id", *housing.AREA_MEASURES, "taxamount"]
    )
    features_df = housing.with_space_features(joined_df).select(
        "id", *housing.CLUSTER_FEATURES
    )
    complete_df = snapshot(complete_rows(features_df))
    return complete_df, Scaler.fit_standard(complete_df, housing.CLUSTER_FEATURES)


def property_elbow_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the k-means inertia of the standardised sales for 2 to 14 clusters."""
    fits = sweep_kmeans(
        *load_sale_features(spark, source_dir), housing.SEGMENT_COUNTS_TO_TRY
    )
    return inertia_curve(spark, fits)


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the centroid, size and standardised error range of each of five sales clusters."""
    sales, scaler = load_sale_features(spark, source_dir)
    model = fit_kmeans(sales, scaler, NUM_CLUSTERS)
    summary = cluster_summary(sales, model, prefix="centre_", span_of=TARGET).drop(
        "inertia"
    )
    return rename_columns(
        summary, {"min_value": "min_logerror_z", "max_value": "max_logerror_z"}
    )


def feature_group_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster properties separately by their location, tax and size features.

    The cluster is null for a property that is missing any feature in the group.
    """
    code_digits = sum(housing.CENSUS_FIELD_WIDTHS.values())
    census_code = col("censustractandblock")
    census_fields = housing.parse_census_fields()
    is_valid_code = (census_code >= 10 ** (code_digits - 1)) & (
        census_code < 10**code_digits
    )
    properties = housing.fill_null_defaults(
        PROPERTIES.read(spark, source_dir)
    ).withColumns(
        {
            name: when(is_valid_code, census_fields[name].try_cast("int"))
            for name in ("county", "tract")
        }
    )

    def cluster_by_feature_group(group: str) -> DataFrame:
        complete_df = complete_rows(properties, FEATURE_GROUPS[group])
        model = fit_kmeans(
            complete_df,
            Scaler.fit_standard(complete_df, FEATURE_GROUPS[group]),
            NUM_CLUSTERS,
        )
        return model.assign(properties).selectExpr(
            "id",
            f"'{group}' as feature_group",
            "cluster is not null as complete",
            "cluster",
        )

    segments = run_concurrently(
        spark,
        {group: partial(cluster_by_feature_group, group) for group in FEATURE_GROUPS},
    )
    return reduce(DataFrame.union, segments.values())


def house_details_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster properties by their one-hot encoded decade, cooling, heating and land use."""
    description_columns = housing.DESCRIPTION_COLUMNS
    properties = housing.read_properties(
        spark, source_dir, ["id", "yearbuilt", *description_columns]
    )
    decade = housing.DECADE_BINS.upper_edge("yearbuilt").cast("int").alias("decade")
    details_df = housing.fill_null_defaults(properties).select(
        "id", decade, *description_columns
    )
    return cluster_categories(
        details_df, ["decade", *description_columns], NUM_CLUSTERS
    )


def segments_per_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit three clusters per zip on living area and tax value, min-max scaled within the zip."""
    column_mapping = {
        "calculatedfinishedsquarefeet": "area_scaled",
        "taxvaluedollarcnt": "value_scaled",
    }
    properties = housing.read_properties(
        spark, source_dir, ["id", "regionidzip", *column_mapping]
    )
    complete_df = rename_columns(complete_rows(properties), column_mapping)
    features = list(column_mapping.values())
    scaled_df = min_max_within_groups(complete_df, features, ["regionidzip"])
    return cluster_within_groups(scaled_df, features, ["regionidzip"], CLUSTERS_PER_ZIP)


def segment_error_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit five clusters of sales by location and test each pair for a difference in mean error."""
    location_columns = ["latitude", "longitude"]
    sales = snapshot(
        complete_rows(
            housing.read_sales_with_properties(spark, source_dir, location_columns)
        )
    )
    model = fit_kmeans(sales, Scaler.identity(location_columns), NUM_CLUSTERS)
    samples = model.assign(sales, "level").selectExpr("level", f"{TARGET} as value")
    test_results = compare_level_means(
        samples, levels=model.centre_table(spark).selectExpr("cluster as level")
    )
    centroid_columns = {
        **model.centre_columns("level_a", "{}_a"),
        **model.centre_columns("level_b", "{}_b"),
    }
    return test_results.withColumns(centroid_columns).selectExpr(
        "level_a as cluster_a",
        "level_b as cluster_b",
        *centroid_columns,
        *test_results.columns[2:],
    )


def segment_model_scoring(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five tax clusters on the sold properties, save the `model`, and score all properties."""
    features = housing.TAX_MEASURES
    properties = housing.read_properties(
        spark, source_dir, ["id", "parcelid", *features]
    )
    flagged_df = snapshot(
        housing.with_sold_flag(properties, SALES.read(spark, source_dir), "sold")
    )
    sold_df = complete_rows(flagged_df.filter("sold"), features)
    model = fit_kmeans(sold_df, Scaler.fit_standard(sold_df, features), NUM_CLUSTERS)

    outputs = JobOutputs.of(spark, "segment_model_scoring", output_dir)
    loaded_model = SegmentModel.from_table(outputs.save("model", model.to_table(spark)))
    return loaded_model.assign(flagged_df, distance="squared_distance").selectExpr(
        "id", "sold and cluster is not null as fitted", "cluster", "squared_distance"
    )


JOBS = (
    property_elbow_curve,
    cluster_profile,
    feature_group_segments,
    house_details_segments,
    segments_per_zip,
    segment_error_tests,
    segment_model_scoring,
)
