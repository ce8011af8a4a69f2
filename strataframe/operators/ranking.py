"""Running totals and ranks over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from strataframe.functions.columns import (
    quote_identifiers,
    aliased_exprs,
    partition_by_sql,
)
from strataframe.operators.joins import join_lookup
from strataframe.workspace import materialize_stats, snapshot


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add per-group `<col>_before` (sum of preceding rows) and `<col>_total` for each count column.

    Rows are range-partitioned and each partition is summed by its own task, so the group-level
    window processes only one subtotal per partition. `order_by` must have no ties within a group.
    """
    group_cols = quote_identifiers(by)
    # Range boundaries are sampled, so materialize the partitions to keep their IDs stable.
    partitioned_df = snapshot(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    subtotals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *aliased_exprs({c: f"sum({c})" for c in count_cols})
    )
    partition_clause = partition_by_sql(by)
    offsets_df = subtotals_df.selectExpr(
        *group_cols,
        "_slice",
        *[
            f"sum({c}) over ({partition_clause} order by _slice) - {c} as {c}_offset"
            for c in count_cols
        ],
        *[f"sum({c}) over ({partition_clause}) as {c}_total" for c in count_cols],
    )

    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{c}_before": F.sum(c).over(running_window) + expr(f"{c}_offset - {c}")
        for c in count_cols
    }
    joined_df = join_lookup(
        partitioned_df, materialize_stats(offsets_df), [*by, "_slice"], match_nulls=True
    )
    return joined_df.withColumns(prefix_sums).drop(
        "_slice", *[f"{c}_offset" for c in count_cols]
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`."""
    totals_df = running_totals(df.withColumn("_rows", lit(1)), by, order_by, ["_rows"])
    return totals_df.select(
        *quote_identifiers(df.columns), (col("_rows_before") + 1).alias(rank_col)
    )
