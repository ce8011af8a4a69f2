"""K-means customer segmentation by age, income and spending."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strataframe.operators.clustering.kmeans import (
    KMeansResult,
    fit_kmeans,
    refit_kmeans,
    sweep_kmeans,
)
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.clustering.reports import (
    cluster_summary,
    cross_tabulate,
    inertia_curve,
    points_with_centres,
)
from strataframe.operators.missing import complete_rows
from strataframe.operators.scaling import Scaler
from strataframe.operators.splits import is_train_row, split_exact
from strataframe.plans.customers import KEY, NUMERIC_COLUMNS, read_prepared_split
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.tables import CUSTOMERS
from strataframe.workspace import run_concurrently

NUM_CLUSTERS = 5
CANDIDATE_CLUSTER_COUNTS = range(2, 12)

# Centroids as (age, income, spending): the existing segments, and the initial values for a refit.
REFERENCE_CENTROIDS = (
    (20, 20, 80),
    (30, 120, 90),
    (40, 60, 50),
    (50, 120, 10),
    (70, 20, 20),
)
INITIAL_CENTROIDS = (
    (20, 20, 10),
    (30, 40, 30),
    (40, 60, 50),
    (50, 80, 70),
    (60, 100, 90),
)

Centroids = Sequence[Sequence[float]]


def fit_scaler(customers: DataFrame) -> Scaler:
    """Fit a min-max scaler on the customers with no missing values in the numeric columns."""
    return Scaler.fit_min_max(
        complete_rows(customers, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def sweep_raw_and_scaled(
    customers: DataFrame, cluster_counts: Sequence[int]
) -> dict[str, dict[int, KMeansResult]]:
    """Fit k-means for each cluster count on both the `raw` and the `scaled` features."""
    scalers = {"raw": Scaler.identity(NUMERIC_COLUMNS), "scaled": fit_scaler(customers)}
    tasks = {
        name: partial(sweep_kmeans, customers, scalers[name], cluster_counts)
        for name in scalers
    }
    return run_concurrently(customers.sparkSession, tasks)


def mall_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the training customers to five clusters, on both raw and scaled features.

    Saves `inertia_raw`, `inertia_scaled`, `centres_raw` and `centres_scaled`.
    """
    customers = split_exact(
        CUSTOMERS.read(spark, source_dir).select(KEY, *NUMERIC_COLUMNS), [KEY]
    )
    reports = {}
    for scaling, fits in sweep_raw_and_scaled(
        customers.filter(is_train_row()), CANDIDATE_CLUSTER_COUNTS
    ).items():
        model = fits[NUM_CLUSTERS].model
        customers = model.assign(customers, f"cluster_{scaling}", where=is_train_row())
        reports[f"inertia_{scaling}"] = inertia_curve(spark, fits)
        reports[f"centres_{scaling}"] = model.centre_table(spark)
    JobOutputs.of(spark, "mall_segments", output_dir).save_all(reports)
    return customers


def mall_feature_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a cluster label based on scaled age and income to the prepared training customers.

    Spending is excluded so the label can be used to predict it without target leakage.
    """
    customers = read_prepared_split(spark, source_dir).select(
        KEY, *NUMERIC_COLUMNS, "split"
    )
    train_df = customers.filter(is_train_row())
    scaler = Scaler.fit_min_max(train_df, ["age", "annual_income"])
    scaled_cols = {
        "age_scaled": scaler.scaled("age"),
        "income_scaled": scaler.scaled("annual_income"),
    }
    return fit_kmeans(train_df, scaler, NUM_CLUSTERS).assign(
        customers.withColumns(scaled_cols), where=is_train_row()
    )


def kmeans_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the centroid, size and inertia of five clusters fitted on all customers, unscaled."""
    customers = CUSTOMERS.read(spark, source_dir)
    return cluster_summary(
        customers, fit_kmeans(customers, Scaler.identity(NUMERIC_COLUMNS), NUM_CLUSTERS)
    )


def assign_to_given_centres(
    spark: SparkSession, source_dir: str, centres: Centroids = REFERENCE_CENTROIDS
) -> DataFrame:
    """Assign each customer to the nearest given centroid and report the squared distance."""
    model = SegmentModel.unscaled(NUMERIC_COLUMNS, centres)
    assigned_df = model.assign(
        CUSTOMERS.read(spark, source_dir), distance="squared_distance"
    )
    return assigned_df.select(KEY, "cluster", "squared_distance")


def kmeans_from_given_centres(
    spark: SparkSession, source_dir: str, centres: Centroids = INITIAL_CENTROIDS
) -> DataFrame:
    """Refit k-means from the given initial centroids until the cluster assignments converge."""
    customers = CUSTOMERS.read(spark, source_dir)
    model = refit_kmeans(customers, SegmentModel.unscaled(NUMERIC_COLUMNS, centres))
    return cluster_summary(customers, model)


def compare_clusterings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate customers by raw and scaled cluster to show the effect of scaling."""
    customers = CUSTOMERS.read(spark, source_dir)
    sweeps = sweep_raw_and_scaled(customers, [NUM_CLUSTERS])
    models = {scaling: fits[NUM_CLUSTERS].model for scaling, fits in sweeps.items()}
    return cross_tabulate(customers, models)


def mall_cluster_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each training customer with its centroid, in raw and scaled units, for plotting.

    Uses the same split as `mall_segments`. The added columns are null for all other customers.
    """
    customers = split_exact(
        CUSTOMERS.read(spark, source_dir).select(KEY, *NUMERIC_COLUMNS), [KEY]
    )
    sweeps = sweep_raw_and_scaled(customers.filter(is_train_row()), [NUM_CLUSTERS])
    assigned_df = customers
    for scaling, fits in sweeps.items():
        model = fits[NUM_CLUSTERS].model
        cluster_col = f"cluster_{scaling}"
        centroid_cols = model.centre_columns(cluster_col, scaling + "_centre_{}")
        assigned_df = model.assign(
            assigned_df, cluster_col, where=is_train_row()
        ).withColumns(centroid_cols)
    scaler = sweeps["scaled"][NUM_CLUSTERS].model.scaler
    is_assigned = col("cluster_scaled").isNotNull()
    scaled_cols = [
        when(is_assigned, scaler.scaled(name)).alias(f"{name}_scaled")
        for name in NUMERIC_COLUMNS
    ]
    return assigned_df.select(
        *customers.columns, *scaled_cols, *assigned_df.columns[len(customers.columns) :]
    )


JOBS = (
    mall_cluster_points,
    mall_segments,
    mall_feature_segments,
    kmeans_centroids,
    assign_to_given_centres,
    kmeans_from_given_centres,
    compare_clusterings,
)
