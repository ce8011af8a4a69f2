"""Property study pipeline: split the cleaned sales, then explore and cluster the training set."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from strataframe.operators.clustering.kmeans import fit_kmeans, sweep_kmeans
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.clustering.reports import cluster_summary, inertia_curve
from strataframe.operators.correlation import regress_target_on_features, pearson_matrix
from strataframe.operators.density import density_curves
from strataframe.operators.frequencies import histograms, value_counts
from strataframe.operators.grouped import moments, melt_measure_by_level
from strataframe.operators.missing import complete_rows
from strataframe.operators.profile import shapes
from strataframe.operators.reshape import melt, melt_levels
from strataframe.operators.rows import sample_rows
from strataframe.operators.scaling import Scaler
from strataframe.operators.significance import compare_level_means, subgroup_tests
from strataframe.operators.splits import (
    split_features_and_target,
    is_train_row,
    separate_splits,
    split_exact,
)
from strataframe.plans import housing
from strataframe.plans import property_cleaning as cleaning
from strataframe.plans.extracts import GEOLOCATED_SALES
from strataframe.plans.housing import TARGET
from strataframe.plans.outputs import JobOutputs
from strataframe.workspace import run_concurrently, snapshot

MEASURES = (TARGET, *housing.CONTINUOUS_MEASURES)
CATEGORIES = (
    "bathroomcnt",
    "bedroomcnt",
    *housing.DESCRIPTION_COLUMNS,
    "county",
    "decade",
)
_TEST_GROUP_COLUMNS = ("category", "measure")


def property_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned properties exactly 60/20/20 into training, validation and test sets.

    Saves the `rows`, `features` and `target` of each split, and their `shapes`.
    """
    outputs = JobOutputs.of(spark, "property_split", output_dir)
    rows = outputs.save("rows", _load_split(spark, source_dir, output_dir))
    features_df, target_df = split_features_and_target(rows, ["id", "split"], TARGET)
    split_shapes = shapes(separate_splits(rows))
    outputs.save_all(
        {"features": features_df, "target": target_df, "shapes": split_shapes}
    )
    return rows.select("id", TARGET, "split")


def _load_split(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    return split_exact(
        cleaning.load_clean_properties(spark, source_dir, output_dir), ["id"]
    )


def property_explore(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test which measures and categories are associated with estimation error in the training set.

    Compares each measure across error bins, and the error across the levels of each categorical
    column. Saves the `split` and, for the training rows, `sample`, `correlations`, `lines`,
    `densities`, `level_means`, `subgroup_tests`, `garage_histogram` and `garage_counts`.
    """
    outputs = JobOutputs.of(spark, "property_explore", output_dir)
    rows = _load_split(spark, source_dir, output_dir)
    rows = outputs.save(
        "split", rows.withColumn("decade", housing.DECADE_BINS.label("yearbuilt"))
    )
    train = rows.filter(is_train_row())
    samples = _build_test_samples(train)
    garages = train.filter("garagetotalsqft > 0")
    subgroup_filter = " or ".join(
        f"(category = '{category}' and level = '{level}')"
        for category, level in housing.SUBGROUPS_OF_INTEREST.items()
    )
    reports = {
        "sample": lambda: sample_rows(train, ["id"], housing.PLOT_SAMPLE_ROWS),
        "correlations": pearson_matrix(train, MEASURES),
        "lines": regress_target_on_features(train, housing.CONTINUOUS_MEASURES, TARGET),
        "densities": lambda: density_curves(samples, [*_TEST_GROUP_COLUMNS, "level"]),
        "level_means": moments(samples, by=[*_TEST_GROUP_COLUMNS, "level"]),
        "subgroup_tests": lambda: subgroup_tests(
            train, TARGET, list(housing.SUBGROUPS_OF_INTEREST)
        ).filter(subgroup_filter),
        "garage_histogram": lambda: histograms(
            garages, {"garagetotalsqft": housing.NUM_GARAGE_BINS}
        ),
        "garage_counts": value_counts(garages, ["garagetotalsqft"], "double"),
    }
    tasks = {
        "tests": lambda: compare_level_means(
            samples, _TEST_GROUP_COLUMNS, levels=_get_test_levels(rows)
        ),
        "findings": lambda: outputs.save_all(reports),
    }
    return run_concurrently(spark, tasks)["tests"]


def _build_test_samples(train: DataFrame) -> DataFrame:
    binned_df = train.selectExpr(
        "*", "'logerror_bin' as category", "logerror_bin as level"
    )
    measures_by_bin = melt(
        binned_df, MEASURES, ["category", "level"], into=("measure", "value")
    )
    error_by_category = melt_measure_by_level(train, TARGET, CATEGORIES).withColumn(
        "measure", lit(TARGET)
    )
    return measures_by_bin.filter("level is not null").unionByName(error_by_category)


def _get_test_levels(rows: DataFrame) -> DataFrame:
    """Return the levels across all splits, so the list of tests is independent of the split."""
    measures = when(col("category") == "logerror_bin", lit(list(MEASURES)))
    return (
        melt_levels(rows, ["logerror_bin", *CATEGORIES])
        .distinct()
        .withColumn("measure", explode(measures.otherwise(lit([TARGET]))))
    )


def property_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five clusters on the training set by lot ratio, basement-plus-garage area, error and tax.

    Saves the `standardised` features, the `inertia_curve` and the `clusters` with their
    standardised error range.
    """
    clean_df = cleaning.load_clean_properties(spark, source_dir, output_dir)
    features_df = housing.with_space_features(clean_df).select(
        "id", *housing.CLUSTER_FEATURES
    )
    rows = split_exact(snapshot(features_df), ["id"])
    train, scaler = _prepare_clustering_inputs(rows)
    fits = sweep_kmeans(train, scaler, housing.SEGMENT_COUNTS_TO_TRY)
    model = fits[housing.NUM_CLUSTERS].model
    JobOutputs.of(spark, "property_segments", output_dir).save_all(
        {
            "standardised": scaler.transform(train).select("id", *scaler.features),
            "inertia_curve": inertia_curve(spark, fits),
            "clusters": cluster_summary(train, model, span_of=TARGET),
        }
    )
    return _segments(rows, model)


def _prepare_clustering_inputs(rows: DataFrame) -> tuple[DataFrame, Scaler]:
    train = complete_rows(rows.filter(is_train_row()), housing.CLUSTER_FEATURES)
    return train, Scaler.fit_standard(train, housing.CLUSTER_FEATURES)


def _segments(rows: DataFrame, model: SegmentModel) -> DataFrame:
    assigned_df = model.assign(rows, where=is_train_row())
    return assigned_df.select("id", *housing.CLUSTER_FEATURES, "split", "cluster")


def property_study_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study from the source tables to the segments, and report each stage's shape.

    Saves the extract and `derived`, `clean`, `splits`, `model`, `segments` and `centres`. A rerun
    with the same `output_dir` rebuilds only the incomplete stages, or all of them if a source
    table has changed.
    """
    outputs = JobOutputs.of(spark, cleaning.STUDY_NAME, output_dir)
    fingerprints = cleaning.fingerprint_study_inputs(spark, source_dir)

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return outputs.table(name).reuse_or_build(build, fingerprints)

    extract_df = GEOLOCATED_SALES.load(spark, source_dir, output_dir)
    derived_df = housing.with_error_bin(
        run_stage("derived", lambda: cleaning.derive_columns(extract_df))
    )
    clean_df = run_stage("clean", lambda: cleaning.drop_incomplete_data(derived_df))
    splits = run_stage("splits", lambda: split_exact(clean_df, ["id"]))

    rows = housing.with_space_features(
        cleaning.conform_to_output_schema(splits, derived_df.schema)
    )
    model = SegmentModel.from_table(
        run_stage(
            "model",
            lambda: fit_kmeans(
                *_prepare_clustering_inputs(rows), housing.NUM_CLUSTERS
            ).to_table(spark),
        )
    )
    segments = run_stage("segments", lambda: _segments(rows, model))
    train = segments.filter(is_train_row())
    centroids = run_stage(
        "centres", lambda: cluster_summary(train, model).filter("n > 0")
    )

    stages = {
        "extract": extract_df,
        "deduplicated": cleaning.get_latest_sale_per_property(extract_df),
        "derived": derived_df,
        "clean": clean_df,
        **separate_splits(splits),
        "centres": centroids.select(*housing.CLUSTER_FEATURES),
    }
    return shapes(stages, "stage")


JOBS = (property_split, property_explore, property_segments, property_study_run)
