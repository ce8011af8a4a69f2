"""Fitted segmentation model, consisting of a feature scaler and cluster centres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from strataframe.functions.columns import (
    NAN_SQL,
    array_sql,
    prevent_inlining,
    double_sql,
    quoted,
)
from strataframe.operators.scaling import Scaler
from strataframe.workspace import create_literal_table

_MODEL_SCHEMA = (
    "position int, feature string, origin double, unit double, centres array<double>"
)


def squared_distance_sql(point: Sequence[str], centre: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance between two vectors of SQL expressions."""
    return " + ".join(
        f"({x} - {c}) * ({x} - {c})" for x, c in zip(point, centre, strict=True)
    )


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centres in scaled feature space. A cluster's ID is its index in `centres`.

    A model fitted on empty input has no centres and assigns null to every row.
    """

    scaler: Scaler
    centres: Sequence[Sequence[float]]

    @classmethod
    def unscaled(
        cls, features: Sequence[str], centres: Sequence[Sequence[float]]
    ) -> SegmentModel:
        """Create a model from centres given in the original feature units."""
        return cls(Scaler.identity(features), centres)

    def assign(
        self,
        table: DataFrame,
        cluster_col: str = "cluster",
        *,
        distance: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Add each row's nearest cluster ID and, optionally, a squared `distance` column.

        Ties resolve to the lowest ID. Both columns are null if the row is missing a feature or does
        not satisfy `where`. Supports streaming DataFrames.
        """
        # Representing missing features as NaN avoids a null check per term in the generated code.
        scaled_cols = {
            f"_axis_{i}": expr(f"coalesce({self.scaler.scaled_sql(name)}, {NAN_SQL})")
            for i, name in enumerate(self.scaler.features)
        }
        distance_exprs = [
            squared_distance_sql(list(scaled_cols), list(map(double_sql, c)))
            for c in self.centres
        ]
        min_distance = expr("nanvl(array_min(_distances), null)")
        output_cols = {
            cluster_col: expr("int(array_position(_distances, _nearest) - 1)")
        }
        if distance:
            output_cols[distance] = col("_nearest")
        return (
            table.withColumns(scaled_cols)
            .withColumn(
                "_distances",
                prevent_inlining(expr(array_sql(distance_exprs or [NAN_SQL]))),
            )
            .withColumn(
                "_nearest", min_distance if where is None else when(where, min_distance)
            )
            .withColumns(output_cols)
            .drop("_distances", "_nearest", *scaled_cols)
        )

    def centre_table(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Return the centres with one row per `cluster` and one column per feature."""
        feature_schema = ", ".join(
            f"{quoted(prefix + name)} double" for name in self.scaler.features
        )
        rows = [
            (cluster_id, *map(float, centre))
            for cluster_id, centre in enumerate(self.centres)
        ]
        return create_literal_table(spark, rows, f"cluster int, {feature_schema}")

    def centre_columns(self, cluster_col: str, name_template: str) -> dict[str, Column]:
        """Build one column per feature that looks up the centre for the ID in `cluster_col`.

        Column names are formatted from `name_template`, e.g. `centre_{}`.
        """
        columns = {}
        for i, name in enumerate(self.scaler.features):
            coordinates_sql = array_sql(
                double_sql(centre[i]) for centre in self.centres
            )
            columns[name_template.format(name)] = expr(
                f"double(get({coordinates_sql}, {quoted(cluster_col)}))"
            )
        return columns

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler and centres to a DataFrame with one row per feature."""
        rows = [
            (i, name, origin, unit, [float(centre[i]) for centre in self.centres])
            for i, (name, (origin, unit)) in enumerate(self.scaler.axes.items())
        ]
        return create_literal_table(spark, rows, _MODEL_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> SegmentModel:
        """Deserialize a model from the output of `to_table`."""
        rows = sorted(model_df.collect(), key=lambda row: row.position)
        scaler = Scaler({row.feature: (row.origin, row.unit) for row in rows})
        return cls(
            scaler, [list(centre) for centre in zip(*[row.centres for row in rows])]
        )
