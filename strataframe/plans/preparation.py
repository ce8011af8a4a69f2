"""Shared preprocessing steps for model inputs: encode, split and scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    as_double_sql,
    text_sql,
)
from strataframe.operators.encoding import Indicator, OneHotEncoder
from strataframe.operators.scaling import Scaler, column_ranges
from strataframe.operators.schema import DISCRETE, columns_with_role
from strataframe.operators.splits import (
    split_features_and_target,
    is_train_row,
    split_exact,
)
from strataframe.workspace import materialize_stats, snapshot


@dataclass(frozen=True)
class PreparedDataset:
    """A preprocessed dataset, with its encoder and the scaling fitted on its training rows.

    `placed` holds the data, with index-encoded categorical columns and a `split` column.

    Min-max scaling changes an indicator only if it is 1 in every training row. `constant_places`
    maps each categorical column to the index of that indicator: 0 if there is none, and None if
    there are no training rows.
    """

    placed: DataFrame
    key: str
    target: str
    encoder: OneHotEncoder
    scaler: Scaler
    constant_places: Mapping[str, float | None]

    def tables(self) -> dict[str, DataFrame]:
        """Return the output tables by name.

        These are `target`, `fields`, and the column blocks of `encoded`, `features` and
        `scaled_features`.
        """
        keys = [self.key, "split"]
        features_df, target_df = split_features_and_target(
            self.placed, keys, self.target
        )

        def scaled_indicator_sql(indicator: Indicator) -> str:
            constant_index = self.constant_places[indicator.column_name]
            return f"{indicator.sql()} - {double_sql(None if constant_index is None else constant_index == indicator.place)}"

        scaled_df = self.scaler.transform(features_df)
        return {
            **self.encoder.blocks("encoded", self.placed, keys),
            **self.encoder.blocks("features", features_df, keys),
            **self.encoder.blocks(
                "scaled_features", scaled_df, keys, scaled_indicator_sql
            ),
            "target": target_df,
            "fields": self.encoder.field_table(),
        }

    def short_form(self) -> DataFrame:
        """Return one row per key with its `_active` indicators, `split` and `_scaled` features."""
        scaled_df = self.scaler.transform(
            self.encoder.with_active(self.placed), "_scaled"
        )
        active_columns = [f"{name}_active" for name in self.encoder.widths]
        scaled_columns = [f"{name}_scaled" for name in self.scaler.features]
        return scaled_df.select(
            quote_identifiers([self.key, *active_columns, "split", *scaled_columns])
        )

    def long_form(self) -> DataFrame:
        """Return one row per key and `feature` with its `value`, target, `split` and `scaled`."""
        id_columns = [self.key, self.target, "split"]
        output_columns = quote_identifiers(
            [self.key, "feature", "value", self.target, "split", "scaled"]
        )
        structs_sql = ", ".join(
            f"struct({text_sql(name)}, {as_double_sql(name)}, {self.scaler.scaled_sql(name)})"
            for name in self.scaler.features
        )
        # Cast explicitly so that the array is typed even when there are no numeric features.
        element_type = "struct<feature string, value double, scaled double>"
        feature_array = expr(f"cast(array({structs_sql}) as array<{element_type}>)")
        numeric_df = self.placed.select(
            *quote_identifiers(id_columns), inline(feature_array)
        ).select(output_columns)
        if not self.constant_places:
            return numeric_df
        map_entries = (
            f"{text_sql(name)}, {double_sql(index)}"
            for name, index in self.constant_places.items()
        )
        scaled_expr = (
            f"value - int(place = map({', '.join(map_entries)})[column_name]) as scaled"
        )
        indicators_df = self.encoder.cells(self.placed, id_columns).selectExpr(
            "*", "name as feature", scaled_expr
        )
        return numeric_df.union(indicators_df.select(output_columns))


def prepare_dataset(
    df: DataFrame, key: str, target: str, stratify: Sequence[str] = ()
) -> PreparedDataset:
    """One-hot encode discrete features, split 60/20/20, and fit min-max scaling on training rows."""
    features = [name for name in df.columns if name not in (key, target)]
    categorical_columns = [
        name for name in columns_with_role(df, DISCRETE) if name in features
    ]
    encoder = OneHotEncoder.fit(df, categorical_columns)
    indexed_df = snapshot(encoder.placed(split_exact(df, [key], stratify)))
    if not features:
        return PreparedDataset(indexed_df, key, target, encoder, Scaler({}), {})
    ranges = materialize_stats(
        column_ranges(indexed_df.filter(is_train_row()), features)
    )
    is_categorical = col("column_name").isin(categorical_columns)
    index_ranges = ranges.filter(is_categorical).collect()
    constant_indices = {
        name: low if low == high else 0 for name, low, high in index_ranges
    }
    scaler = Scaler.from_ranges(ranges.filter(~is_categorical))
    return PreparedDataset(indexed_df, key, target, encoder, scaler, constant_indices)
