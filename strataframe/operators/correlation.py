"""Pearson correlation and simple linear regression.

Missing values use pairwise deletion: each column pair uses every row where both are present.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strataframe.functions.arithmetic import clamp
from strataframe.functions.columns import number
from strataframe.operators.joint_moments import joint_moments


def pearson_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute `n` and Pearson's `r` for each pair of measures; `column_a` is the one listed first.

    `r` is null unless both measures have nonzero variance.
    """
    r = expr("ab / nullif(sqrt(aa) * sqrt(bb), 0)")
    moments_df = joint_moments(df, list(combinations(measures, 2)))
    return moments_df.select(
        "column_a", "column_b", "n", clamp(r, -1.0, 1.0).alias("r")
    )


def fit_linear_regressions(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Regress `column_b` on `column_a` for each pair, returning `n`, `slope` and `intercept`.

    The least-squares coefficients are null unless `column_a` has nonzero variance.
    """
    slope_sql = "ab / nullif(aa, 0)"
    return joint_moments(df, pairs).selectExpr(
        "column_a",
        "column_b",
        "n",
        f"{slope_sql} as slope",
        f"mean_b - {slope_sql} * mean_a as intercept",
    )


def regress_target_on_features(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Regress `target` on each `feature` separately using `fit_linear_regressions`."""
    regressions_df = fit_linear_regressions(
        df, [(feature, target) for feature in features]
    )
    return regressions_df.selectExpr("column_a as feature", "n", "slope", "intercept")


def with_fitted_values(
    df: DataFrame, target: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add the fitted values of `target` from a separate regression on each feature.

    `output_cols` maps each feature to the name of its output column.
    """
    fits = regress_target_on_features(df, list(output_cols), target).collect()
    predictions = {
        fit.feature: number(fit.feature) * fit.slope + fit.intercept for fit in fits
    }
    return df.withColumns(
        {name: predictions[feature] for feature, name in output_cols.items()}
    )
