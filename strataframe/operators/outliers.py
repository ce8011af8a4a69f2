"""Outlier detection with Tukey's fences, set a multiple of the IQR below Q1 and above Q3."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strataframe.functions.columns import (
    quote_identifiers,
    double_sql,
    aliased_exprs,
    as_double_sql,
    quoted,
)
from strataframe.operators.joins import join_lookup
from strataframe.operators.profile import describe
from strataframe.operators.quantiles import column_quantiles
from strataframe.operators.reshape import melt, fill_missing_column_rows
from strataframe.operators.schema import columns_with_suffix, numeric_columns
from strataframe.workspace import materialize_stats

OUTLIER_SUFFIX = "_outlier"
IQR_MULTIPLIER = 1.5


def compute_fences(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    multiple: float = IQR_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Compute `n`, `q1`, `q3`, `iqr` and both fences per group and non-empty `column_name`."""
    quartiles_df = column_quantiles(
        df, measures, {"q1": 0.25, "q3": 0.75}, by, exact=exact
    )
    iqr = col("q3") - col("q1")
    return quartiles_df.withColumns(
        {
            "iqr": iqr,
            "lower_fence": col("q1") - multiple * iqr,
            "upper_fence": col("q3") + multiple * iqr,
        }
    )


def count_outliers(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    multiple: float = IQR_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Return `compute_fences` output with exact outlier counts, `n_below` and `n_above`.

    Values equal to a fence are not counted.
    """
    group_cols = [*by, "column_name"]
    fences_df = materialize_stats(
        compute_fences(df, measures, by, multiple=multiple, exact=exact)
    )
    stat_exprs = {
        name: f"max({name})" for name in fences_df.columns if name not in group_cols
    }
    count_exprs = {"n_below": "count_if(excess < 0)", "n_above": "count_if(excess > 0)"}
    report_df = (
        _filter_outside_fences(melt(df, measures, by), fences_df, group_cols)
        .unionByName(fences_df, allowMissingColumns=True)
        .groupBy(*quote_identifiers(group_cols))
        .agg(*aliased_exprs(stat_exprs | count_exprs))
    )
    return (
        report_df
        if by
        else fill_missing_column_rows(report_df, measures, ["n", "n_below", "n_above"])
    )


def find_outlier_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    multiple: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per outlier, with its group's fences and its `distance` beyond them."""
    fences_df = materialize_stats(compute_fences(df, measures, by, multiple=multiple))
    outliers_df = _filter_outside_fences(
        melt(df, measures, [*keys, *by]), fences_df, [*by, "column_name"]
    )
    return outliers_df.withColumn("distance", F.abs("excess")).drop("excess")


def _filter_outside_fences(
    long_df: DataFrame, fences_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    bounds_df = fences_df.select(
        *quote_identifiers(group_cols), "lower_fence", "upper_fence"
    )
    return (
        join_lookup(long_df, bounds_df, group_cols, "inner", match_nulls=True)
        .filter("value < lower_fence or value > upper_fence")
        .withColumn("excess", expr(_excess_sql("value", "lower_fence", "upper_fence")))
    )


def _excess_sql(value: str, lower: str, upper: str) -> str:
    """Return SQL for the signed distance beyond the fences; 0 if the value or fences are null."""
    return f"coalesce({value} - greatest({lower}, least({value}, {upper})), 0)"


@dataclass(frozen=True)
class Fences:
    """Lower and upper fences per measure, fitted once and applied to batch or streaming data."""

    limits: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measures: Sequence[str] | None = None,
        multiple: float = IQR_MULTIPLIER,
    ) -> Fences:
        """Fit fences for the given measures (default: numeric columns except outlier scores)."""
        if measures is None:
            measures = [
                name
                for name in numeric_columns(df)
                if not name.endswith(OUTLIER_SUFFIX)
            ]
        return cls.from_table(compute_fences(df, measures, multiple=multiple), measures)

    @classmethod
    def from_table(cls, fences_df: DataFrame, measures: Sequence[str]) -> Fences:
        """Load ungrouped `compute_fences` output. Measures absent from it have no outliers."""
        rows = fences_df.select("column_name", "lower_fence", "upper_fence").collect()
        fences_by_column = {name: (lower, upper) for name, lower, upper in rows}
        return cls(
            {name: fences_by_column.get(name, (None, None)) for name in measures}
        )

    def score(self, df: DataFrame, *, signed: bool = False) -> DataFrame:
        """Add `<measure>_outlier`: the distance beyond a fence, or 0 if in range or missing.

        If `signed` is true, distances below the lower fence are negative.
        """
        scores = {}
        for name, (lower, upper) in self.limits.items():
            excess = expr(
                _excess_sql(as_double_sql(name), double_sql(lower), double_sql(upper))
            )
            scores[name + OUTLIER_SUFFIX] = excess if signed else F.abs(excess)
        return df.withColumns(scores)


def filter_outlier_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows of a scored DataFrame in which any measure is an outlier."""
    predicates = [
        f"{quoted(name)} != 0"
        for name in columns_with_suffix(scored_df, OUTLIER_SUFFIX)
    ]
    return scored_df.filter(" or ".join(predicates) or "false")


def describe_distances(scored_df: DataFrame) -> DataFrame:
    """Run `describe` on the positive distances in each outlier score column."""
    score_cols = columns_with_suffix(scored_df, OUTLIER_SUFFIX)
    positive_exprs = [
        f"if({name} > 0, {name}, null) as {name}"
        for name in quote_identifiers(score_cols)
    ]
    return describe(scored_df.selectExpr(*positive_exprs), score_cols)
