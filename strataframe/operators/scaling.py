"""Min-max and standard scaling, fitted on one DataFrame and applied to any other."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    number,
    as_double_sql,
)
from strataframe.operators.grouped import moments_sql
from strataframe.operators.joins import with_group_stats
from strataframe.operators.reshape import aggregate_per_column


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `min_value` and `max_value` per `column_name`; both are null for all-null columns."""

    def build_aggs(field) -> dict[str, str]:
        value_sql = as_double_sql(field.name)
        return {"min_value": f"min({value_sql})", "max_value": f"max({value_sql})"}

    return aggregate_per_column(df, columns, build_aggs)


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as `(value - offset) / scale`, using the pairs stored in `axes`.

    Values are not clipped and missing values stay missing. A feature that was constant when fitted
    has a scale of 1. One that was all null has no offset and scales to null.
    """

    axes: Mapping[str, tuple[float | None, float]]

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaler:
        """Return a scaler that leaves feature values unchanged."""
        return cls(dict.fromkeys(features, (0.0, 1.0)))

    @classmethod
    def fit_min_max(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler that maps each feature's minimum in `df` to 0 and its maximum to 1."""
        return cls.from_ranges(column_ranges(df, features))

    @classmethod
    def from_ranges(cls, ranges_df: DataFrame) -> Scaler:
        """Build a min-max scaler from `column_ranges` output, such as previously saved ranges."""
        rows = ranges_df.select("column_name", "min_value", "max_value").collect()
        return cls(
            {
                name: (low, 1.0 if low == high else high - low)
                for name, low, high in rows
            }
        )

    @classmethod
    def fit_standard(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler that gives each feature mean 0 and population standard deviation 1."""
        stats_df = aggregate_per_column(
            df, features, lambda field: moments_sql(as_double_sql(field.name))
        )
        return cls(
            {
                name: (mean, std * math.sqrt((n - 1) / n) if std else 1.0)
                for name, n, mean, std in stats_df.select(
                    "column_name", "n", "mean", "std"
                ).collect()
            }
        )

    @property
    def features(self) -> list[str]:
        """The names of the scaled columns, in order."""
        return list(self.axes)

    def scaled_sql(self, feature: str) -> str:
        """Return the SQL expression for a scaled feature."""
        offset, scale = self.axes[feature]
        return (
            f"(({as_double_sql(feature)} - {double_sql(offset)}) / {double_sql(scale)})"
        )

    def scaled(self, feature: str) -> Column:
        """Return a scaled feature as a Column."""
        return expr(self.scaled_sql(feature))

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the features with scaled values, or add new columns if `suffix` is given."""
        return df.withColumns({name + suffix: self.scaled(name) for name in self.axes})


def min_max_within_groups(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Min-max scale each feature to [0, 1] within its group. Constant features become 0."""
    range_aggs, scaled_cols = {}, {}
    for i, name in enumerate(features):
        min_col, max_col = f"_low_{i}", f"_high_{i}"
        range_aggs |= {min_col: F.min(number(name)), max_col: F.max(number(name))}
        scale_sql = f"if({min_col} = {max_col}, 1, {max_col} - {min_col})"
        scaled_cols[name] = expr(f"({as_double_sql(name)} - {min_col}) / {scale_sql}")
    ranges_df = df.groupBy(*quote_identifiers(by)).agg(
        *[agg.alias(name) for name, agg in range_aggs.items()]
    )
    return (
        with_group_stats(df, ranges_df, by).withColumns(scaled_cols).drop(*range_aggs)
    )
