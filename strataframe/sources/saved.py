"""Versioned tables with atomic commits, so readers never see a partial write.

Each write goes to a new numbered directory and is committed by writing a manifest last. Readers use
the highest version that has a manifest. Nothing is overwritten or deleted, so an interrupted write
leaves the previous version current and in-progress reads are unaffected.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strataframe import files
from strataframe.functions.columns import quote_identifiers
from strataframe.sources import csv_files
from strataframe.sources.merge_rule import MergeRule

_MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class TableVersion:
    """A committed table version, with writer-supplied metadata in `notes`."""

    name: str
    file_format: str
    schema: StructType
    notes: Mapping[str, Any]


@dataclass(frozen=True)
class SavedTable:
    """A versioned table stored under `path`, as `parquet` or as `csv` with headers."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._version_names()):
            manifest_path = files.join_path(self.path, name, _MANIFEST_FILE)
            if files.exists(self.spark, manifest_path):
                manifest = json.loads(files.read_text(self.spark, manifest_path))
                schema = StructType.fromJson(manifest["schema"])
                return TableVersion(name, manifest["format"], schema, manifest["notes"])
        return None

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest), with the schema it was written with.

        For an upsert table, the base and deltas are merged using the rule in the manifest.
        """
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete table has been saved in {self.path}")
        if "merge_rule" not in version.notes:
            return self._scan(version)
        rule = MergeRule(**version.notes["merge_rule"])
        return rule.visible(rule.apply(*self.parts(version)))

    def parts(self, version: TableVersion) -> list[DataFrame]:
        """Return a DataFrame for each parent version, followed by one for `version` itself."""
        version_names = [*version.notes.get("on_top_of", ()), version.name]
        return [self._scan(replace(version, name=name)) for name in version_names]

    def _scan(self, version: TableVersion) -> DataFrame:
        version_dir = self.folder(version)
        if version.file_format == "csv":
            return csv_files.read_csv(self.spark, version_dir, version.schema)
        df = self.spark.read.schema(version.schema).parquet(version_dir)
        if df.columns == version.schema.names:
            return df
        return df.selectExpr(*quote_identifiers(version.schema.names))

    def folder(self, version: TableVersion) -> str:
        """Return a version's data directory, for use by external readers."""
        return files.join_path(self.path, version.name)

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Commit `df` as the latest version. `partition_by` is supported for Parquet only."""
        if partition_by and self.file_format != "parquet":
            raise ValueError("Only Parquet tables can be partitioned")
        version_numbers = [
            int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._version_names()
        ]
        name = f"v{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        version = TableVersion(name, self.file_format, df.schema, notes or {})
        if self.file_format == "csv":
            csv_files.write_csv(df, self.folder(version))
        else:
            df.write.partitionBy(*partition_by).parquet(self.folder(version))
        manifest = json.dumps(
            {
                "format": self.file_format,
                "schema": df.schema.jsonValue(),
                "notes": version.notes,
            }
        )
        files.write_text_atomic(
            self.spark, files.join_path(self.folder(version), _MANIFEST_FILE), manifest
        )
        return version

    def reuse_or_build(
        self,
        build: Callable[[], DataFrame],
        input_fingerprints: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the table, building it first if it is missing or stale.

        The table is stale unless every entry of `input_fingerprints` matches the version's `notes`.
        """
        version = self.latest()
        if (
            version is None
            or not (input_fingerprints or {}).items() <= version.notes.items()
        ):
            version = self.write(build(), notes=input_fingerprints)
        return self.read(version)

    def _version_names(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
            )
        )
