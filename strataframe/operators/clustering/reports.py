"""Summary reports for fitted clustering models."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strataframe.operators.clustering.kmeans import KMeansResult
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.missing import complete_rows
from strataframe.operators.reshape import fill_missing_keys
from strataframe.workspace import create_literal_table


def inertia_curve(
    spark: SparkSession, results: Mapping[int, KMeansResult]
) -> DataFrame:
    """Return the row count `n`, `total` sum of squares and `inertia` for each `k`."""
    rows = [
        (k, result.rows, result.total, result.inertia) for k, result in results.items()
    ]
    return create_literal_table(
        spark, rows, "k int, n bigint, total double, inertia double"
    ).coalesce(1)


def find_elbow(results: Mapping[int, KMeansResult]) -> int:
    """Return the k at the elbow of the inertia curve.

    The elbow is the point furthest below the line joining the curve's endpoints (Satopaa et al.,
    2011), so the sweep should extend past the expected k on both sides. Ties resolve to the
    smaller k.
    """
    min_k, max_k = min(results), max(results)
    drop_per_cluster = (results[min_k].inertia - results[max_k].inertia) / max(
        max_k - min_k, 1
    )
    return min(
        sorted(results),
        key=lambda k: results[k].inertia + (k - min_k) * drop_per_cluster,
    )


def cluster_summary(
    df: DataFrame, model: SegmentModel, *, prefix: str = "", span_of: str | None = None
) -> DataFrame:
    """Return the centre, size `n` and `inertia` of each `cluster`, including empty clusters.

    If `span_of` names a feature, also include its scaled `min_value` and `max_value`.
    """
    agg_exprs = [count("*").alias("n"), F.sum("_distance").alias("inertia")]
    if span_of:
        scaled_col = model.scaler.scaled(span_of)
        agg_exprs += [
            F.min(scaled_col).alias("min_value"),
            F.max(scaled_col).alias("max_value"),
        ]
    complete_df = complete_rows(df, model.scaler.features)
    stats_df = (
        model.assign(complete_df, distance="_distance")
        .groupBy("cluster")
        .agg(*agg_exprs)
    )
    centres_df = model.centre_table(df.sparkSession, prefix)
    return centres_df.join(stats_df, "cluster", "left").fillna(0, ["n", "inertia"])


def points_with_centres(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Return complete rows with scaled features, `cluster` and `centre_<feature>` columns."""
    assigned_df = model.assign(complete_rows(df, model.scaler.features))
    centre_cols = model.centre_columns("cluster", "centre_{}")
    return model.scaler.transform(assigned_df).withColumns(centre_cols)


def cross_tabulate(df: DataFrame, models: Mapping[str, SegmentModel]) -> DataFrame:
    """Count the rows in every combination of the models' clusters, including empty combinations.

    The output columns are `cluster_<model>`, `n`, and centre coordinates as `<model>_<feature>`.
    """
    cluster_cols = [f"cluster_{name}" for name in models]
    for cluster_col, model in zip(cluster_cols, models.values()):
        df = model.assign(complete_rows(df, model.scaler.features), cluster_col)
    combinations_df = create_literal_table(
        df.sparkSession,
        product(*[range(len(model.centres)) for model in models.values()]),
        ", ".join(f"{cluster_col} int" for cluster_col in cluster_cols),
    )
    counts_df = df.groupBy(*cluster_cols).agg(count("*").alias("n"))
    crosstab_df = fill_missing_keys(counts_df, combinations_df, ["n"])
    for cluster_col, (name, model) in zip(cluster_cols, models.items()):
        crosstab_df = crosstab_df.withColumns(
            model.centre_columns(cluster_col, name + "_{}")
        )
    return crosstab_df
