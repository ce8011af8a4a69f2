"""Distributed summation of fixed-size NumPy arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many tasks, partial sums are aggregated in Spark before being collected to the driver.
MOST_SUMS_TO_FETCH = 200


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    max_tasks: int | None = None,
) -> np.ndarray:
    """Sum `batch_func` over all Arrow batches of a DataFrame of doubles in a single pass.

    `batch_func` receives a (columns, rows) array, with NaN for null, and returns an array of `shape`.
    Set `max_tasks` to coalesce the input when only a few tasks are needed.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += batch_func(
                np.array([column.to_numpy(False) for column in batch.columns])
            )
        yield pa.record_batch({"slot": np.arange(sums.size), "amount": sums.ravel()})

    input_df = df if max_tasks is None else df.coalesce(max_tasks)
    partial_sums = input_df.mapInArrow(sum_partition, "slot bigint, amount double")
    if max_tasks is None or max_tasks > MOST_SUMS_TO_FETCH:
        partial_sums = partial_sums.groupBy("slot").agg(F.sum("amount"))
    flat_indices, values = (
        column.to_numpy() for column in partial_sums.toArrow().columns
    )
    return (
        np.bincount(flat_indices, values, np.prod(shape)).reshape(shape).astype(float)
    )
