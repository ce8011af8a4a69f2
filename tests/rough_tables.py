"""Generate a test copy of the source tables with injected data quality issues.

The copy has extra nulls and NaNs, keys exceeding 32 bits, duplicate sales, skewed keys (one parcel
has a third of all sales, one ZIP code a third of all properties), and multi-file tables.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from strataframe.sources.tables import (
    CUSTOMERS,
    FLOWERS,
    LISTING_LINES,
    LOOKUPS,
    PROPERTIES,
    SALES,
)

SCALABLE_TABLES = (PROPERTIES, SALES, CUSTOMERS, FLOWERS, LISTING_LINES)
ALL_TABLES = (*SCALABLE_TABLES, *LOOKUPS.values())
SKEWED_COLUMNS = {(SALES.name, "parcelid"), (PROPERTIES.name, "regionidzip")}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for spec in ALL_TABLES:
        table = pq.read_table(spec.path(source_dir))
        if spec in SCALABLE_TABLES:
            table = pa.table(
                {
                    name: _inject_dirty_values(spec, name, table[name], rng)
                    for name in spec.types
                }
            )
        if spec == SALES:
            table = pa.concat_tables([table, table.slice(0, 60)])
        write_shuffled_parts(
            table, Path(spec.path(target_dir)), 3 if spec in SCALABLE_TABLES else 1, rng
        )


def write_shuffled_parts(
    table: pa.Table, output_dir: Path, num_parts: int, rng: np.random.Generator
) -> None:
    """Write the rows in random order to a directory of Parquet part files."""
    output_dir.mkdir(parents=True)
    for part_index, row_indices in enumerate(
        np.array_split(rng.permutation(len(table)), num_parts)
    ):
        pq.write_table(
            table.take(row_indices), output_dir / f"part-{part_index}.parquet"
        )


def _inject_dirty_values(
    spec, column_name: str, values: pa.ChunkedArray, rng: np.random.Generator
):
    def replace_fraction(fraction: float, value: object) -> pa.ChunkedArray:
        return pc.if_else(
            rng.random(len(values)) < fraction, pa.scalar(value, values.type), values
        )

    if (spec.name, column_name) in SKEWED_COLUMNS:
        values = replace_fraction(1 / 3, pc.mode(values)[0]["mode"].as_py())
    if column_name in (spec.key, "parcelid"):
        return pc.add(values, 2**40)
    if pa.types.is_floating(values.type):
        values = replace_fraction(0.005, float("nan"))
    return replace_fraction(0.01, None)
