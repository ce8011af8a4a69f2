"""Scratch storage for intermediate tables, and size-based execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataframe import files

# Broadcast threshold: the maximum size of a table's files or rows.
SMALL_TABLE_BYTES = 10 * 1024 * 1024

# Per-group statistics up to this many rows are inlined in the query plan instead of written out.
MOST_INLINE_ROWS = 20_000

# Typical Parquet row group size.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# Thread-local Spark property that holds the directory of the innermost `scratch_scope`.
_SCRATCH_SCOPE_PROPERTY = "strataframe.scratchScope"

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession, *names: str) -> str:
    """Return a path under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strataframe-"))
        root = sc.getCheckpointDir()
    return files.join_path(root, "strataframe", *names)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory that lasts until the `scratch_scope` or the application ends."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_SCOPE_PROPERTY
    ) or get_shared_dir(spark, "scratch")
    return files.create_temp_directory(spark, parent_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's snapshots on exit, so that they don't accumulate across jobs.

    Results computed in the block must be saved before it exits. The scope covers `run_concurrently`
    steps and streaming queries started in the block, but not work on other threads.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_PROPERTY)
    with files.temporary_folder(spark, get_shared_dir(spark, "scratch")) as scope_dir:
        sc.setLocalProperty(_SCRATCH_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_PROPERTY, outer_scope_dir)


def snapshot(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and return a scan of it.

    The snapshot survives executor loss, allows column pruning in later passes, and has a known
    size. It is deleted when its `scratch_scope` exits, or otherwise when the application ends.
    """
    return _materialize_to_parquet(
        create_scratch_dir(table.sparkSession), table, compression
    )


@contextmanager
def passing_snapshots(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `snapshot` whose output is deleted when the block exits."""
    with files.temporary_folder(spark, get_shared_dir(spark, "scratch")) as temp_dir:
        yield lambda table: _materialize_to_parquet(
            files.join_path(temp_dir, uuid.uuid4().hex), table
        )


def _materialize_to_parquet(
    path: str, table: DataFrame, compression: str | None = None
) -> DataFrame:
    table.write.parquet(path, mode="append", compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_stats(stats_df: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame of per-group statistics for reuse.

    Up to `MOST_INLINE_ROWS` rows are inlined in the query plan. Larger results use `snapshot`.
    """
    with cached(stats_df):
        arrow_table = stats_df.limit(MOST_INLINE_ROWS + 1).toArrow()
        if arrow_table.num_rows > MOST_INLINE_ROWS:
            return snapshot(stats_df)
    return stats_df.sparkSession.createDataFrame(arrow_table, stats_df.schema)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate for a join."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast."""
    return estimate_size_bytes(table) <= SMALL_TABLE_BYTES


def spread(table: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan has too few tasks.

    This happens with a few small files, since a single task reads a whole Parquet row group.
    Larger inputs are returned unchanged.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = [] if table.isStreaming else table.inputFiles()
    if not 0 < len(paths) <= num_cores // 2:
        return table
    if any(files.size(spark, path) > ROW_GROUP_BYTES for path in paths):
        return table
    return table.repartition(num_cores)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently, so that short Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
