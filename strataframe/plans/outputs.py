"""Storage for the side outputs that a job writes in addition to its main result."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strataframe import files
from strataframe.sources.saved import SavedTable
from strataframe.workspace import run_concurrently, get_shared_dir

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutputs:
    """A job's output directory, with one `SavedTable` per output name."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> JobOutputs:
        """Return the outputs located at `<output_dir>/<job_name>`.

        `output_dir` defaults to a new run directory under the shared directory.
        """
        root = output_dir or get_shared_dir(spark, "runs", uuid.uuid4().hex)
        outputs = cls(spark, files.join_path(root, job_name))
        _log.info("%s saves its tables in %s", job_name, outputs.folder)
        return outputs

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return files.join_path(self.folder, name)

    def table(self, name: str, file_format: str = "parquet") -> SavedTable:
        """Return the versioned table for the named output."""
        return SavedTable(self.spark, self.path(name), file_format)

    def export(self, name: str) -> AbstractContextManager[str]:
        """Provide a staging directory for plain files that replaces `path(name)` on exit.

        This gives downstream consumers a stable path to the latest export. Previous exports are
        archived in `_superseded`.
        """
        return files.replacing_folder(
            self.spark, self.path(name), self.path("_superseded")
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame, partitioned by `split` if it has that column, and read it back."""
        output_table = self.table(name)
        partition_columns = ["split"] if "split" in df.columns else []
        return output_table.read(output_table.write(df, partition_by=partition_columns))

    def save_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Save several tables concurrently.

        Pass a callable for any table whose construction triggers Spark jobs.
        """

        def build_and_save(name: str) -> DataFrame:
            table = tables[name]
            return self.save(name, table if isinstance(table, DataFrame) else table())

        return run_concurrently(
            self.spark, {name: partial(build_and_save, name) for name in tables}
        )
