"""Exact Spearman rank correlation.

Each pair of measures is ranked over the rows where both are non-null, and ties get their average
rank. Only distinct values are ranked, once per measure. Each value carries one count per paired
measure, so the work scales with the number of measures rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, expr

from strataframe.functions.arithmetic import clamp
from strataframe.functions.columns import array_sql, as_double_sql, text_sql
from strataframe.operators.joins import join_lookup
from strataframe.operators.ranking import running_totals
from strataframe.operators.schema import require_columns
from strataframe.operators.significance import ALPHA, with_significance
from strataframe.workspace import (
    MOST_INLINE_ROWS,
    is_broadcastable,
    materialize_stats,
    snapshot,
)


def spearman(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute `n` and the exact `rho` for each pair of measures.

    `column_a` is the measure listed first. `rho` is null if there are fewer than three rows or
    either measure is constant.
    """
    measures_df = select_indexed_measures(df, measures)
    measures_df = snapshot(
        measures_df.groupBy(*measures_df.columns).agg(count("*").alias("weight"))
    )
    return _correlate_ranks(
        measures_df, _build_rank_table(measures_df, len(measures)), measures
    )


def spearman_tests(
    df: DataFrame, measures: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run `spearman` and add t-test columns: `df`, two-sided `p_value` and `reject`."""
    t_sql = "if(abs(rho) = 1, double('inf'), rho * sqrt((n - 2) / (1 - rho * rho)))"
    tests_df = spearman(df, measures).selectExpr(
        "*", f"{t_sql} as t", "if(rho is null, null, double(n - 2)) as df"
    )
    return with_significance(tests_df, alpha).drop("t")


def select_indexed_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the measures as double columns named `x0`, `x1` and so on."""
    if len(measures) < 2:
        raise ValueError("Name at least two columns")
    require_columns(df, measures)
    return df.selectExpr(
        *[f"{as_double_sql(name)} as x{i}" for i, name in enumerate(measures)]
    )


def _build_rank_table(measures_df: DataFrame, width: int) -> DataFrame:
    """Build a rank lookup keyed by `measure` and `value`. Over the rows where measure j is also
    non-null, `with<j>` is the value's count and `rank<j>` is its mean-centred rank."""
    indices = range(width)
    counts_df = (
        measures_df.selectExpr(
            f"posexplode({array_sql(f'x{i}' for i in indices)}) as (measure, value)",
            *[f"if(x{j} is null, 0, weight) as with{j}" for j in indices],
        )
        .filter("value is not null")
        .groupBy("measure", "value")
        .agg(*[expr(f"sum(with{j}) as with{j}") for j in indices])
    )
    cumulative_df = running_totals(
        counts_df, ["measure"], [asc("value")], [f"with{j}" for j in indices]
    )
    rank_exprs = [
        f"with{j}_before + (with{j} - with{j}_total) / 2 as rank{j}" for j in indices
    ]
    return snapshot(cumulative_df.selectExpr(*counts_df.columns, *rank_exprs))


def _correlate_ranks(
    measures_df: DataFrame, ranks_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    indices = range(len(measures))
    ranked_df = measures_df
    for i in indices:
        rank_exprs = [f"rank{j} as rank{i}_{j}" for j in indices if j != i]
        lookup_df = ranks_df.filter(f"measure = {i}").selectExpr(
            f"value as x{i}", *rank_exprs
        )
        if not is_broadcastable(lookup_df) and lookup_df.count() <= MOST_INLINE_ROWS:
            # A low-cardinality measure can still be broadcast if materialized separately.
            lookup_df = materialize_stats(lookup_df)
        ranked_df = join_lookup(
            ranked_df, lookup_df, [f"x{i}"], left_like=measures_df
        ).drop(f"x{i}")

    def build_pair_sql(i: int, j: int) -> str:
        a, b = f"rank{i}_{j}", f"rank{j}_{i}"
        n, sum_aa, sum_bb, sum_ab = (
            f"sum(if({a} + {b} is null, null, {term} * weight))"
            for term in ("1", f"{a} * {a}", f"{b} * {b}", f"{a} * {b}")
        )
        rho = f"if({n} < 3, null, try_divide({sum_ab}, sqrt({sum_aa} * {sum_bb})))"
        names_sql = (
            f"{text_sql(measures[i])} as column_a, {text_sql(measures[j])} as column_b"
        )
        return f"struct({names_sql}, coalesce({n}, 0) as n, {rho} as rho)"

    pairs_sql = array_sql(build_pair_sql(i, j) for i, j in combinations(indices, 2))
    correlations_df = ranked_df.selectExpr(f"{pairs_sql} as report").selectExpr(
        "inline(report)"
    )
    return correlations_df.withColumn("rho", clamp(col("rho"), -1.0, 1.0))
