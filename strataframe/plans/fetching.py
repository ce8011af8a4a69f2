"""Ingestion of source tables from a database into a source directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strataframe import files
from strataframe.sources.database import Database
from strataframe.sources.tables import SourceTable


def fetch_table(
    spark: SparkSession,
    database: Database,
    table: SourceTable,
    source_dir: str,
    remote_name: str | None = None,
) -> bool:
    """Copy a table to `source_dir` unless it already exists, and return whether it was copied.

    The read is partitioned on the table's first column. Output is staged and published only once
    the write completes.
    """
    path = table.path(source_dir)
    if files.exists(spark, path):
        return False
    df = database.read_table(
        spark, remote_name or table.name, split_on=table.first_column
    )
    with files.published_folder(spark, path) as staging_dir:
        table.conform(df).write.parquet(staging_dir)
    return True
