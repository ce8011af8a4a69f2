"""Rules for merging rows that share a key. Rules are serializable, so a table can store its own."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from strataframe.functions.columns import quote_identifiers, quoted_col, aliased_exprs
from strataframe.operators.joins import equi_join
from strataframe.workspace import is_broadcastable


@dataclass(frozen=True)
class MergeRule:
    """Merge `keys`, plus a SQL aggregate for each other column that can be applied incrementally.

    A row whose `marker` column is true is a tombstone for a deleted key. Tombstones are stored but
    hidden from readers.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    marker: str | None = None

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        if not self.aggregates:
            return df.distinct()
        return df.groupBy(*quote_identifiers(self.keys)).agg(
            *aliased_exprs(self.aggregates)
        )

    def apply(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        """Merge `deltas` into `base`, returning one row per key. `base` must have unique keys."""
        if not deltas:
            return base
        changes = reduce(DataFrame.unionByName, deltas)
        changed_keys = changes.select(*quote_identifiers(self.keys))
        if not is_broadcastable(changed_keys):
            return self.combine(base.unionByName(changes))
        # The change set is small: broadcast its keys to avoid shuffling unmatched base rows.
        matched, unmatched = (
            equi_join(base, broadcast(changed_keys), self.keys, how, match_nulls=True)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self.combine(matched.unionByName(changes)))

    def visible(self, df: DataFrame) -> DataFrame:
        """Filter tombstones out of merged rows and drop the marker column."""
        return (
            df.filter(~quoted_col(self.marker)).drop(self.marker) if self.marker else df
        )
