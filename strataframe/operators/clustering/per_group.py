"""Per-group k-means that scales to any number and size of groups.

Centres are stored in a DataFrame. Each group is initialized in a single task from a bounded sample
of its points. Iterations over all points use joins and aggregations, so large groups are
distributed across tasks. All groups use the same iterations and stopping rule, regardless of size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from strataframe.functions.columns import quote_identifiers, array_sql, as_double_sql
from strataframe.operators.clustering import kernels
from strataframe.operators.clustering import points as sampling
from strataframe.operators.clustering.kmeans import KMeansSettings
from strataframe.operators.clustering.model import squared_distance_sql
from strataframe.operators.joins import join_lookup, with_group_stats
from strataframe.operators.scaling import Scaler
from strataframe.workspace import passing_snapshots, materialize_stats


def cluster_within_groups(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    k: int,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Add a `cluster` ID, zero-based within each group and null for rows missing a feature.

    A group with fewer than `k` distinct points gets one cluster per point.
    """
    feature_cols = [f"x{i}" for i in range(len(features))]
    with passing_snapshots(df.sparkSession) as snapshot:
        points_df = snapshot(
            sampling.build_weighted_points(
                df, Scaler.identity(features), settings.seed, by
            )
        )
        models_df = snapshot(
            _initialize_models(points_df, feature_cols, by, k, settings)
        )
        for _ in range(settings.max_steps):
            unconverged_df = models_df.filter("not _settled")
            if unconverged_df.isEmpty():
                break
            updated_df = _run_lloyd_step(
                points_df, unconverged_df, feature_cols, by, k, settings.tolerance
            )
            models_df = snapshot(models_df.filter("_settled").unionByName(updated_df))
        models_df = materialize_stats(models_df)

    distances_expr = _distances_sql(
        [as_double_sql(name) for name in features], "_centres", k
    )
    return (
        join_lookup(
            df,
            models_df.select(*quote_identifiers(by), "_centres"),
            by,
            match_nulls=True,
        )
        .withColumn("_distances", expr(distances_expr))
        .withColumn("cluster", expr(_nearest_cluster_sql("_distances")))
        .drop("_centres", "_distances")
    )


def _distances_sql(point: Sequence[str], centres_col: str, k: int) -> str:
    """Build SQL for squared distances to the centres in a flattened array; null if out of range."""
    num_features = len(point)
    distance_exprs = [
        squared_distance_sql(
            point,
            [
                f"get({centres_col}, {c * num_features + i})"
                for i in range(num_features)
            ],
        )
        for c in range(k)
    ]
    return array_sql(distance_exprs)


def _nearest_cluster_sql(distances_col: str) -> str:
    return f"int(array_position({distances_col}, array_min({distances_col})) - 1)"


def _initialize_models(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    by: Sequence[str],
    k: int,
    settings: KMeansSettings,
) -> DataFrame:
    """Return each group's initial state.

    The state is `_centres`, the previous centres `_earlier` (null) and the convergence flag
    `_settled` (false).
    """
    group_cols = quote_identifiers(by)
    group_stats_df = points_df.groupBy(*group_cols).agg(
        count("*").alias("_distinct"),
        F.sum("weight").alias("_rows"),
        expr(
            f"count(*) * ({' + '.join(f'var_pop({col})' for col in feature_cols)}) as _scatter"
        ),
        *[avg(col).alias(f"_mean_{col}") for col in feature_cols],
    )
    distance_to_mean_sql = squared_distance_sql(
        feature_cols, [f"_mean_{col}" for col in feature_cols]
    )
    sample_df = sampling.importance_sample(
        with_group_stats(points_df, group_stats_df, by),
        [
            "1 / _distinct",
            "weight / _rows",
            f"try_divide({distance_to_mean_sql}, _scatter)",
        ],
    )
    sample_df = sample_df.selectExpr(*group_cols, *feature_cols, "weight")
    key_names = list(by)
    restarts = settings.restarts
    seed = settings.seed

    def init_group_centres(group: pa.Table) -> pa.Table:
        coordinates = np.array([group[col].to_numpy() for col in feature_cols])
        weights = group["weight"].to_numpy()
        centres = kernels.starting_centres(coordinates, weights, k, restarts, seed)
        return (
            group.select(key_names)
            .slice(0, 1)
            .append_column("_centres", [[centres.ravel()]])
        )

    centres_field = StructField("_centres", ArrayType(DoubleType()))
    schema = StructType(
        [*(sample_df.schema[name] for name in key_names), centres_field]
    )
    centres_df = sample_df.groupBy(*group_cols).applyInArrow(init_group_centres, schema)
    return centres_df.selectExpr(
        "*", "cast(null as array<double>) as _earlier", "false as _settled"
    )


def _run_lloyd_step(
    points_df: DataFrame,
    models_df: DataFrame,
    feature_cols: Sequence[str],
    by: Sequence[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Update each model's centres, or mark it converged if reassignments are within `tolerance`."""
    group_cols = quote_identifiers(by)
    assigned_df = (
        join_lookup(points_df, models_df, by, "inner", match_nulls=True)
        .selectExpr(
            *group_cols,
            *feature_cols,
            "weight",
            f"{_distances_sql(feature_cols, '_centres', k)} as _now",
            f"{_distances_sql(feature_cols, '_earlier', k)} as _before",
        )
        .withColumn("_cluster", expr(_nearest_cluster_sql("_now")))
        .withColumn("_was", expr(_nearest_cluster_sql("_before")))
    )
    # Reseed empty clusters with the group's point that is farthest from its nearest centre.
    mean_exprs = [
        f"coalesce(sum({col} * weight) filter (where _cluster = {cluster_id})"
        f" / sum(weight) filter (where _cluster = {cluster_id}), max_by({col}, array_min(_now)))"
        for cluster_id in range(k)
        for col in feature_cols
    ]
    within_tolerance = (
        f"sum(if(_cluster = _was, 0, weight)) <= {tolerance} * sum(weight)"
    )
    # The null check handles groups with fewer than `k` distinct points, which have fewer centres.
    no_empty_clusters = " and ".join(
        f"bool_or(_was <=> {c} or _now[{c}] is null)" for c in range(k)
    )
    updates_df = assigned_df.groupBy(*group_cols).agg(
        expr(f"{array_sql(mean_exprs)} as _means"),
        expr(f"{within_tolerance} and {no_empty_clusters} as _stable"),
    )
    return join_lookup(
        updates_df, models_df, by, match_nulls=True, left_like=models_df
    ).selectExpr(
        *group_cols,
        "_stable as _settled",
        "if(_stable, _earlier, slice(_means, 1, size(_centres))) as _centres",
        "_centres as _earlier",
    )
