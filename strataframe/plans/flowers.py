"""Jobs that test for differences between flower species and cluster flowers by their measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strataframe.operators.clustering.kmeans import fit_kmeans, sweep_kmeans
from strataframe.operators.clustering.reports import inertia_curve, points_with_centres
from strataframe.operators.filters import filter_not_missing
from strataframe.operators.joins import with_group_stats
from strataframe.operators.missing import complete_rows
from strataframe.operators.reshape import melt
from strataframe.operators.scaling import Scaler
from strataframe.operators.significance import t_tests
from strataframe.operators.splits import is_train_row, split_exact
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.tables import FLOWERS
from strataframe.workspace import materialize_stats

FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
NUM_CLUSTERS = 3
SEGMENT_COUNTS_TO_TRY = range(2, 12)


def prepare_clustering_inputs(flowers: DataFrame) -> tuple[DataFrame, Scaler]:
    """Return the flowers with all four features present, and a min-max scaler fitted on them."""
    complete_df = complete_rows(flowers, FEATURE_COLUMNS).select(
        "row_id", *FEATURE_COLUMNS
    )
    return complete_df, Scaler.fit_min_max(complete_df, FEATURE_COLUMNS)


def flower_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the training flowers to three clusters using scaled features.

    Species is included in the output but is not used for clustering. Saves `scaled_train`,
    `inertia_curve` and `centres`.
    """
    flowers = split_exact(FLOWERS.read(spark, source_dir), ["row_id"])
    train_df, scaler = prepare_clustering_inputs(flowers.filter(is_train_row()))
    fits = sweep_kmeans(train_df, scaler, SEGMENT_COUNTS_TO_TRY)
    model = fits[NUM_CLUSTERS].model
    JobOutputs.of(spark, "flower_segments", output_dir).save_all(
        {
            "scaled_train": scaler.transform(train_df),
            "inertia_curve": inertia_curve(spark, fits),
            "centres": model.centre_table(spark),
        }
    )
    return model.assign(flowers, where=is_train_row()).select(
        "row_id", "species", "split", "cluster"
    )


def cluster_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scaled features, cluster and centroid of each fully measured flower, for plotting."""
    flowers, scaler = prepare_clustering_inputs(FLOWERS.read(spark, source_dir))
    return points_with_centres(flowers, fit_kmeans(flowers, scaler, NUM_CLUSTERS))


def flower_species_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each species' count and `share` per cluster, to evaluate cluster purity."""
    flowers = complete_rows(FLOWERS.read(spark, source_dir), FEATURE_COLUMNS)
    assigned_df = fit_kmeans(*prepare_clustering_inputs(flowers), NUM_CLUSTERS).assign(
        flowers
    )
    counts_df = materialize_stats(
        assigned_df.groupBy("cluster", "species").agg(count("*").alias("n"))
    )
    cluster_sizes_df = counts_df.groupBy("cluster").agg(F.sum("n").alias("size"))
    joined_df = with_group_stats(counts_df, cluster_sizes_df, ["cluster"])
    return joined_df.selectExpr(*counts_df.columns, "n / size as share")


def student_t_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a t-test on each feature for every pair of species, assuming equal variances."""
    labeled_df = filter_not_missing(FLOWERS.read(spark, source_dir), ["species"])
    long_df = melt(labeled_df, FEATURE_COLUMNS, ["species"], into=("measure", "value"))
    return t_tests(
        long_df.withColumnRenamed("species", "level"), ["measure"], pooled=True
    )


JOBS = (flower_segments, cluster_points, flower_species_by_cluster, student_t_tests)
