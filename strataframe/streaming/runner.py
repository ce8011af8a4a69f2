"""Run a streaming query over all available data, with its checkpoint stored beside its output."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strataframe import files
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.merged import UpsertTable
from strataframe.sources.tables import SourceTable

# Spark file source options that cap each micro-batch at 1 TiB of input files.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(2**40)}

# Schema of the checkpoint's file source log, which has one entry per file in each micro-batch.
_SOURCE_LOG_SCHEMA = "path string, batchId long"


class TableOwnershipError(RuntimeError):
    """The table was written by another stream, so resuming would skip or duplicate rows."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} is not from this stream's progress; use a new output folder"
        )


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job. All write methods have exactly-once semantics."""

    source_dir: str
    outputs: JobOutputs
    batch_limit: Mapping[str, str]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        job_name: str,
        source_dir: str,
        output_dir: str | None,
        batch_limit: Mapping[str, str],
    ) -> StreamRun:
        """Create a run of `job_name` that resumes from any existing state in `output_dir`."""
        return cls(source_dir, JobOutputs.of(spark, job_name, output_dir), batch_limit)

    def arriving(self, table: SourceTable) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return table.stream(self.outputs.spark, self.source_dir, self.batch_limit)

    def pending(self, table: SourceTable) -> DataFrame:
        """Return the unprocessed rows as a batch DataFrame that scans only the new files.

        Used to plan the run, so that planning cost does not grow with the processed history.
        """
        spark = self.outputs.spark
        checkpoint_dir = self.outputs.path("progress")
        commit_files = files.list_directory(
            spark, files.join_path(checkpoint_dir, "commits")
        )
        committed_ids = [int(name) for name in commit_files if name.isdigit()]
        if not committed_ids:
            return table.read(spark, self.source_dir)
        source_log_df = spark.read.json(
            files.join_path(checkpoint_dir, "sources", "0"), _SOURCE_LOG_SCHEMA
        )
        processed_paths_df = source_log_df.filter(
            f"batchId <= {max(committed_ids)}"
        ).select("path")
        return table.read_except(spark, self.source_dir, processed_paths_df)

    def append(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a Parquet table, whose metadata log tracks the files of committed batches."""
        path = self.outputs.path(name)
        if files.exists(self.outputs.spark, path) and not self._stream_id():
            raise TableOwnershipError(path)
        writer = stream_df.writeStream.format("parquet").option("path", path)
        self._catch_up(writer.partitionBy(*partition_by))
        return self.outputs.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(self, stream_df: DataFrame, table: UpsertTable) -> DataFrame:
        """Upsert each micro-batch into `table`, which skips replayed batches."""
        if {load_id.split()[0] for load_id in table.merged_loads()} - {
            self._stream_id()
        }:
            raise TableOwnershipError(table.saved.path)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(f"{self._stream_id()} {batch_id}", batch_df)

        self._catch_up(stream_df.writeStream.foreachBatch(upsert_batch))
        return table.read() if table.merged_loads() else self._nothing_like(stream_df)

    def replace(
        self,
        agg_df: DataFrame,
        name: str,
        build_report: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite a table after each micro-batch with `build_report` of the running aggregate."""
        table = self.outputs.table(name)

        def write_report(batch_df: DataFrame, _: int) -> None:
            table.write(build_report(batch_df))

        self._catch_up(
            agg_df.writeStream.outputMode("complete").foreachBatch(write_report)
        )
        return (
            table.read() if table.latest() else build_report(self._nothing_like(agg_df))
        )

    def _stream_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata, or None if there is no checkpoint."""
        spark = self.outputs.spark
        path = files.join_path(self.outputs.path("progress"), "metadata")
        return (
            json.loads(files.read_text(spark, path))["id"]
            if files.exists(spark, path)
            else None
        )

    def _catch_up(self, writer: DataStreamWriter) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", self.outputs.path("progress")
        )
        query = checkpointed_writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _nothing_like(self, stream_df: DataFrame) -> DataFrame:
        return self.outputs.spark.createDataFrame([], stream_df.schema)
