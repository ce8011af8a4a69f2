"""Jobs that select the number of k-means clusters using the elbow method."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, try_divide

from strataframe.operators.clustering.kmeans import sweep_kmeans
from strataframe.operators.clustering.reports import (
    cluster_summary,
    find_elbow,
    inertia_curve,
)
from strataframe.operators.scaling import Scaler
from strataframe.plans import customer_clusters, flowers, housing
from strataframe.plans.outputs import JobOutputs
from strataframe.plans.property_clusters import load_sale_features
from strataframe.sources.tables import CUSTOMERS, FLOWERS
from strataframe.workspace import run_concurrently


def mall_flower_elbow_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inertia curves (k = 2 to 11) for raw customers, scaled customers and scaled flowers."""
    results = run_concurrently(
        spark,
        {
            "mall": lambda: customer_clusters.sweep_raw_and_scaled(
                CUSTOMERS.read(spark, source_dir),
                customer_clusters.CANDIDATE_CLUSTER_COUNTS,
            ),
            "flowers": lambda: sweep_kmeans(
                *flowers.prepare_clustering_inputs(FLOWERS.read(spark, source_dir)),
                flowers.SEGMENT_COUNTS_TO_TRY,
            ),
        },
    )
    sweeps = {
        "mall_raw": results["mall"]["raw"],
        "mall_scaled": results["mall"]["scaled"],
        "flowers_scaled": results["flowers"],
    }
    curves = [
        inertia_curve(spark, fits).select(lit(name).alias("curve"), "*")
        for name, fits in sweeps.items()
    ]
    return reduce(DataFrame.union, curves)


def choose_cluster_count(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster sales, customers and flowers, choosing k at the elbow of each inertia curve.

    Returns one row per dataset and cluster: the selected `k`, the fraction of variance `explained`,
    and the cluster's size, inertia and scaled centroid (`centre`). Saves each dataset's `_curve`,
    `_model` and `_segments`.
    """
    outputs = JobOutputs.of(spark, "choose_cluster_count", output_dir)
    customers = CUSTOMERS.read(spark, source_dir)

    def cluster_dataset(
        name: str, df: DataFrame, scaler: Scaler, cluster_counts: Sequence[int]
    ) -> DataFrame:
        fits = sweep_kmeans(df, scaler, cluster_counts)
        k = find_elbow(fits)
        best_fit = fits[k]
        outputs.save_all(
            {
                f"{name}_curve": inertia_curve(spark, fits).withColumn(
                    "chosen", col("k") == k
                ),
                f"{name}_model": best_fit.model.to_table(spark),
                f"{name}_segments": best_fit.model.assign(df),
            }
        )
        return cluster_summary(df, best_fit.model).select(
            lit(name).alias("dataset"),
            lit(k).alias("k"),
            (1 - try_divide(lit(best_fit.inertia), lit(best_fit.total))).alias(
                "explained"
            ),
            "cluster",
            "n",
            "inertia",
            to_json(struct(*scaler.features)).alias("centre"),
        )

    tasks = {
        "properties": lambda: cluster_dataset(
            "properties",
            *load_sale_features(spark, source_dir),
            housing.SEGMENT_COUNTS_TO_TRY,
        ),
        "customers": lambda: cluster_dataset(
            "customers",
            customers,
            customer_clusters.fit_scaler(customers),
            customer_clusters.CANDIDATE_CLUSTER_COUNTS,
        ),
        "flowers": lambda: cluster_dataset(
            "flowers",
            *flowers.prepare_clustering_inputs(FLOWERS.read(spark, source_dir)),
            flowers.SEGMENT_COUNTS_TO_TRY,
        ),
    }
    return reduce(DataFrame.union, run_concurrently(spark, tasks).values())


JOBS = (mall_flower_elbow_curves, choose_cluster_count)
