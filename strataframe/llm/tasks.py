"""Helpers for running NumPy code over a DataFrame's texts or groups in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from strataframe.llm.arrays import run_offsets
from strataframe.llm.frames import sanitize_text
from strataframe.llm.texts import blocks


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    """Unpickles as the wrapped value. Broadcasts otherwise use plain pickle, which omits code."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_column: str,
    return_type: str,
    block_bytes: int = 1 << 20,
) -> Column:
    """Apply `func` to blocks of whole texts as an Arrow UDF, returning one value per text.

    The function is broadcast, so any model it references is loaded once per worker. Memory usage
    scales with `block_bytes` plus the longest text, regardless of the session's Arrow batch size.
    """
    broadcast_func = share(spark, func)

    @arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(block) for block in blocks(texts, block_bytes)]
        )

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return apply_to_blocks.asNondeterministic()(sanitize_text(text_column))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans two batches.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(run_offsets(combined[key].to_numpy())[-2])
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending
