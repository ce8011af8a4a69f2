"""Single-pass means, sums of squares and cross-products for column pairs, without exploding rows.

Each partition is reduced to one partial aggregate per pair. Values are shifted by an observed value
to avoid precision loss at large magnitudes and to give constants a sum of squares of exactly 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from strataframe.functions.columns import (
    array_sql,
    aliased_exprs,
    as_double_sql,
    text_sql,
)
from strataframe.operators.schema import require_columns
from strataframe.workspace import create_literal_table

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCT_COLUMNS = ("aa", "bb", "ab")
_SUMMARY_COLUMNS = ("pair", "n", "a", "b", *_PRODUCT_COLUMNS)


def joint_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute `n`, `mean_a`, `mean_b` and the centered sums of products `aa`, `bb` and `ab` for each
    `column_a` and `column_b`, using only rows where both values are present."""
    if not pairs:
        raise ValueError("Name at least two columns")
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    require_columns(df, columns)
    pair_indices = [(columns.index(a), columns.index(b)) for a, b in pairs]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((6, len(pair_indices)))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            batch_moments = np.array(
                [_compute_pair_moments(values[a], values[b]) for a, b in pair_indices]
            )
            totals = _merge_moments(totals, batch_moments.T)
        yield pa.record_batch(
            [np.arange(len(pair_indices), dtype=float), *totals], _SUMMARY_COLUMNS
        )

    numeric_df = df.selectExpr(
        *[f"{as_double_sql(name)} as x{i}" for i, name in enumerate(columns)]
    )
    schema = ", ".join(f"{name} double" for name in _SUMMARY_COLUMNS)
    placeholder_df = create_literal_table(
        df.sparkSession, [(i,) for i in range(len(pairs))], "pair double"
    )
    partials_df = (
        numeric_df.mapInArrow(aggregate_partition, schema)
        .filter("n > 0")
        .unionByName(placeholder_df, True)
    )

    origin_exprs = [f"max_by({x}, n) over (partition by pair) as {x}0" for x in "ab"]
    mean_offsets = {x: f"sum(n * ({x} - {x}0)) / sum(n)" for x in "ab"}
    agg_exprs = {"n": "bigint(coalesce(sum(n), 0))"}
    agg_exprs |= {f"mean_{x}": f"max({x}0) + {mean_offsets[x]}" for x in "ab"}
    for x, y in _PRODUCT_COLUMNS:
        shifted_sum_sql = f"sum({x}{y} + n * ({x} - {x}0) * ({y} - {y}0))"
        agg_exprs[x + y] = (
            f"{shifted_sum_sql} - sum(n) * ({mean_offsets[x]}) * ({mean_offsets[y]})"
        )
    a, b = (
        f"{array_sql(text_sql(pair[side]) for pair in pairs)}[int(pair)]"
        for side in (0, 1)
    )
    merged_df = (
        partials_df.selectExpr("*", *origin_exprs)
        .groupBy("pair")
        .agg(*aliased_exprs(agg_exprs))
    )
    return merged_df.selectExpr(f"{a} as column_a", f"{b} as column_b", *agg_exprs)


def _compute_pair_moments(a: np.ndarray, b: np.ndarray) -> list[float]:
    valid_mask = ~(np.isnan(a) | np.isnan(b))
    if not valid_mask.any():
        return [0.0] * 6
    values = np.stack([a[valid_mask], b[valid_mask]])
    offsets = values - values[:, :1]
    mean_offsets = offsets.mean(axis=1)
    a, b = offsets - mean_offsets[:, None]
    return [
        len(a),
        *(values[:, 0] + mean_offsets),
        (a * a).sum(),
        (b * b).sum(),
        (a * b).sum(),
    ]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta_a, delta_b = deltas = right[1:3] - left[1:3]
    correction = (
        left[0]
        * right_weight
        * np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return np.vstack(
        [n, left[1:3] + right_weight * deltas, left[3:] + right[3:] + correction]
    )
