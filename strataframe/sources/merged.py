"""A merge-on-read versioned table with one row per key, updated through upserts.

An upsert writes only the incoming rows as a delta, so its cost depends on the size of the load, not
the table. Readers merge the base with the deltas written since. Every few loads the deltas are
compacted into one, and the whole table is rewritten only once they reach a set fraction of the base
size. A load's data and ID are committed atomically, so a crash can neither lose nor duplicate it.
Concurrent writers are not supported.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame

from strataframe.sources.merge_rule import MergeRule
from strataframe.sources.saved import SavedTable
from strataframe.workspace import estimate_size_bytes

# Rewrite the whole table once the deltas reach this fraction of the base size.
_REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """Writer for a merge-on-read table. Any `SavedTable` with the same path can read it."""

    saved: SavedTable
    rule: MergeRule
    loads_between_folds: int = 8

    def merged_loads(self) -> list[str]:
        """Return the IDs of the loads already merged into the table, oldest first."""
        version = self.saved.latest()
        return version.notes["loads"] if version else []

    def upsert(self, load_id: str, df: DataFrame) -> None:
        """Insert new keys and update existing ones. Skips a load that has already been merged."""
        merged_load_ids = self.merged_loads()
        if load_id in merged_load_ids:
            return
        latest = self.saved.latest()
        parent_versions = [*latest.notes["on_top_of"], latest.name] if latest else []
        notes = {
            "loads": [*merged_load_ids, load_id],
            "on_top_of": parent_versions,
            "merge_rule": asdict(self.rule),
        }
        version = self.saved.write(self.rule.combine(df), notes=notes)
        if len(parent_versions) < self.loads_between_folds:
            return
        base, *deltas = self.saved.parts(version)
        changes = reduce(DataFrame.unionByName, deltas)
        if estimate_size_bytes(changes) < _REWRITE_THRESHOLD * estimate_size_bytes(
            base
        ):
            self.saved.write(
                self.rule.combine(changes),
                notes={**notes, "on_top_of": parent_versions[:1]},
            )
        else:
            self.compact()

    def compact(self) -> None:
        """Rewrite the base and deltas as a single Parquet directory, retaining tombstones."""
        version = self.saved.latest()
        if version and version.notes["on_top_of"]:
            compacted = self.rule.apply(*self.saved.parts(version))
            self.saved.write(compacted, notes={**version.notes, "on_top_of": []})

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return self.saved.read()
