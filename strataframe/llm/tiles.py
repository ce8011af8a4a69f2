"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile is a single block or a pair of blocks. Every
pair of members to be compared falls in exactly one tile. Pairs are generated only within a task
and are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    signum,
    when,
    xxhash64,
)

from strataframe.llm.arrays import offsets_to_row_indices, run_offsets
from strataframe.workspace import Materializer

BLOCK_LOAD = 256


def assign_tiles(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Replicate each member once per `tile` it belongs to, adding its `side` in that tile.

    `members` has the columns `group`, `node`, `load` (1 for a typical member) and `settled`. Settled
    members are not compared with each other, so even a huge group of them takes only linear work.
    """
    block_count_exprs = {
        name: ceil(F.sum(when(condition, col("load")).otherwise(0)) / BLOCK_LOAD).alias(
            name
        )
        for name, condition in {
            "open": ~col("settled"),
            "closed": col("settled"),
        }.items()
    }
    block_counts = members.groupBy("group").agg(
        *block_count_exprs.values(), count("*").alias("members")
    )
    block_counts = materialize(
        block_counts.filter("open > 0 and members > 1").drop("members")
    )
    own_block_expr = (
        "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open))"
    )
    other_block_expr = "explode(sequence(0, if(settled, open, open + closed) - 1))"
    replicated = members.join(block_counts, "group").selectExpr(
        "*", f"{own_block_expr} own", f"{other_block_expr} other"
    )
    return replicated.select(
        *members.drop("group", "load", "settled").columns,
        xxhash64("group", least("own", "other"), greatest("own", "other")).alias(
            "tile"
        ),
        signum(col("own") - col("other")).cast("tinyint").alias("side"),
    )


def get_partner_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of each row's partners. Rows must be sorted by tile and side."""
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    sides = batch["side"].to_numpy()
    tile_indices = offsets_to_row_indices(tile_offsets)
    right_starts = (
        tile_offsets[:-1] + np.bincount(tile_indices, sides < 0).astype(np.int64)
    )[tile_indices]
    ends = tile_offsets[1:][tile_indices]
    starts = np.select(
        [sides < 0, sides == 0], [right_starts, np.arange(len(sides)) + 1], ends
    )
    return starts, ends - starts
