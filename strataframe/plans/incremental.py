"""An incremental extract of geolocated sales, maintained by upserting each new load."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from strataframe.operators.joins import salted_join
from strataframe.operators.rows import latest_per_key
from strataframe.plans import housing
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.merge_rule import MergeRule
from strataframe.sources.merged import UpsertTable
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import PROPERTIES, SALES

MERGE_KEYS = ("id", housing.TARGET)
PROPERTY_ATTRIBUTES = (
    "latitude",
    "longitude",
    "regionidzip",
    "propertylandusetypeid",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
)

# The dates on which a new load of sales begins.
LOAD_START_DATES = (date(2017, 7, 1), date(2018, 1, 1))


@dataclass(frozen=True)
class IncrementalExtract:
    """One row per property record and distinct sale whose latest date is in the study year.

    A new sale is inserted, a later date updates it, and a date after the study year soft-deletes it.
    The tombstone prevents a late-arriving row with an earlier date from reinserting the sale.
    """

    saved: SavedTable

    @property
    def table(self) -> UpsertTable:
        """The underlying upsert table, which keeps the latest row per key by transaction date."""
        value_cols = ("parcelid", "transactiondate", *PROPERTY_ATTRIBUTES, "removed")
        merge_exprs = {name: f"max_by({name}, transactiondate)" for name in value_cols}
        return UpsertTable(
            self.saved, MergeRule(MERGE_KEYS, merge_exprs, marker="removed")
        )

    def merge(
        self, loads: Iterable[tuple[str, DataFrame]], properties: DataFrame
    ) -> None:
        """Upsert the named loads of sales in order, skipping any that are already merged."""
        start_date, end_date = housing.STUDY_YEAR
        attributes_df = properties.select("id", "parcelid", *PROPERTY_ATTRIBUTES)
        geolocated_df = attributes_df.filter(housing.HAS_COORDINATES)
        for load_name, sales in loads:
            if load_name in self.table.merged_loads():
                continue
            # The latest date is kept, so rows before the study year cannot insert or delete a sale.
            filtered_df = sales.filter(col("transactiondate") >= start_date)
            latest_df = latest_per_key(
                filtered_df, ["parcelid", housing.TARGET], "transactiondate"
            )
            changes_df = salted_join(
                latest_df, geolocated_df, ["parcelid"], left_like=filtered_df
            ).select(
                *MERGE_KEYS,
                "parcelid",
                "transactiondate",
                *PROPERTY_ATTRIBUTES,
                (col("transactiondate") > end_date).alias("removed"),
            )
            self.table.upsert(load_name, changes_df)

    def read(self) -> DataFrame:
        """Read the current state of the extract."""
        return self.table.read()


def find_pending_loads(
    sales: DataFrame, load_starts: Sequence[date], merged_loads: Sequence[str]
) -> list[tuple[str, DataFrame]]:
    """Group the daily batches not yet in `merged_loads` into loads, with null load dates last.

    A batch ID is the load date plus a checksum of its rows, and a load's name lists its batch IDs.
    A new date therefore loads only its own rows, and a batch whose rows have changed is merged
    again, which is safe because the merge is idempotent.
    """
    row_hash_sum = F.sum(xxhash64(*sales.columns).cast("decimal(38, 0)"))
    checksums = (
        sales.groupBy("loaddate")
        .agg(F.hex(xxhash64(row_hash_sum, count("*"))))
        .collect()
    )
    merged_batch_ids = {
        batch_id for load_name in merged_loads for batch_id in load_name.split()
    }
    batches_by_period = defaultdict(dict)
    for load_date, checksum in sorted(
        checksums, key=lambda row: row.loaddate or date.max
    ):
        if f"{load_date}:{checksum}" not in merged_batch_ids:
            batches_by_period[bisect_right(sorted(load_starts), load_date or date.max)][
                f"{load_date}:{checksum}"
            ] = load_date

    def filter_by_load_dates(load_dates: Sequence[date | None]) -> DataFrame:
        load_date_col = col("loaddate")
        matches_date = load_date_col.isin(
            [load_date for load_date in load_dates if load_date]
        )
        return sales.filter(
            matches_date | load_date_col.isNull()
            if None in load_dates
            else matches_date
        )

    loads = [
        (" ".join(batches), filter_by_load_dates(list(batches.values())))
        for batches in batches_by_period.values()
    ]
    return loads if loads or merged_loads else [("nothing", sales)]


def extract_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_starts: Sequence[date] = LOAD_START_DATES,
) -> DataFrame:
    """Upsert pending loads of sales into the saved `extract` and return the updated table."""
    outputs = JobOutputs.of(spark, "extract_incremental_merge", output_dir)
    extract = IncrementalExtract(outputs.table("extract"))
    loads = find_pending_loads(
        SALES.read(spark, source_dir), load_starts, extract.table.merged_loads()
    )
    extract.merge(loads, PROPERTIES.read(spark, source_dir, housing.HAS_COORDINATES))
    return extract.read()


JOBS = (extract_incremental_merge,)
