"""Shuffle a corpus into shards with a keyed permutation of row numbers, using only Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm.frames import bind_once, unique_column_name
from strataframe.operators.ranking import with_rank
from strataframe.workspace import snapshot

FEISTEL_ROUNDS = 8

# Rows are numbered within hash buckets. The bucket count is capped because offsets are broadcast.
ROWS_PER_BUCKET = 64
MAX_BUCKET_BITS = 20

# A bucket that exceeds twice the mean size by this many rows has a hot key and is ranked in slices.
HOT_BUCKET_ROWS = 100_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to `size - 1` (Black and Rogaway, 2002).

    Each value is split into two base-`side` digits, and each round adds a hash of one digit to the
    other. This permutes a domain of `side**2` values, which may be slightly larger than `size`.
    Out-of-range results are permuted again until they are in range (cycle walking).
    """

    size: int
    seed: int = 0

    @property
    def side(self) -> int:
        """The smallest positive integer whose square is at least `size`."""
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(
            index, lambda value: self._through(value, range(FEISTEL_ROUNDS), 1)
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(
            position,
            lambda value: self._through(value, range(FEISTEL_ROUNDS)[::-1], -1),
        )

    def _through(self, value: Column, rounds: range, direction: int) -> Column:
        side = lit(self.side).cast("long")

        def apply_round(state: Column, round_index: Column) -> Column:
            high = call_function("div", state, side)
            low = state % side

            def shift_digit(digit: Column, other_digit: Column) -> Column:
                shift = pmod(xxhash64(lit(self.seed), round_index, other_digit), side)
                return pmod(digit + direction * shift, side)

            even = shift_digit(high, low) * side + low
            odd = high * side + shift_digit(low, high)
            return when(round_index % 2 == 0, even).otherwise(odd)

        return aggregate(array(*map(lit, rounds)), value.cast("long"), apply_round)

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        # A cycle walk visits each out-of-range value at most once, so this many steps suffice.
        steps = array_repeat(lit(0), self.side**2 - self.size)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def cycle_walk(initial: Column) -> Column:
            return when(initial < self.size, initial).otherwise(
                aggregate(steps, initial, permute_if_out_of_range)
            )

        return bind_once(permute(start), cycle_walk)


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `row_number`, `shard` (zero-based) and `slot` (gapless zero-based index in the shard).

    A `FeistelPermutation` maps each row number to the position `slot * shards + shard`, so shard
    sizes differ by at most one row, and a reader can compute which row is in any slot. The result
    depends on the ids, the texts and the seed, not on the order or partitioning of the input.

    Rows with null ids, rows with null texts and duplicate rows each get their own slot. Rows with
    the same id and text are assigned their slots in arbitrary order.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, n_rows = _assign_row_numbers(documents, id_column, text)
    position = FeistelPermutation(n_rows, seed).forward(col("row_number"))
    shard_columns = {
        "shard": (col("slot") % shards).cast("int"),
        "slot": expr(f"slot div {shards}"),
    }
    return numbered.withColumn("slot", position).withColumns(shard_columns)


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` to a new directory, and return a DataFrame reading it.

    Each shard is a partition directory `shard=<n>`. Its files, sorted by name, contain consecutive
    slots in order. A large shard is written by multiple tasks.
    """
    spark = assigned.sparkSession
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard", compression="zstd")
    return spark.read.schema(assigned.schema).parquet(path)


def _assign_row_numbers(
    documents: DataFrame, id_column: str, text: str
) -> tuple[DataFrame, int]:
    """Number the rows from 0 by id hash. Only the id column is read to compute bucket sizes."""
    n_rows = documents.count()
    bucket_bits = min(max((n_rows // ROWS_PER_BUCKET).bit_length(), 1), MAX_BUCKET_BITS)
    bucket_col, offset_col, is_hot_col = (
        unique_column_name(documents, name) for name in ("bucket", "before", "hot")
    )
    bucketed = documents.withColumn(
        bucket_col, shiftright(xxhash64(quoted_col(id_column)), 64 - bucket_bits)
    )
    offsets = snapshot(
        bucketed.groupBy(bucket_col)
        .count()
        .select(
            bucket_col,
            (F.sum("count").over(Window.orderBy(bucket_col)) - col("count")).alias(
                offset_col
            ),
            (col("count") > 2 * (n_rows >> bucket_bits) + HOT_BUCKET_ROWS).alias(
                is_hot_col
            ),
        )
    )
    with_offsets = bucketed.join(broadcast(offsets), bucket_col)

    order_cols = [quoted_col(id_column), xxhash64(quoted_col(text))]
    rank_in_bucket = row_number().over(
        Window.partitionBy(bucket_col).orderBy(*order_cols)
    )
    ranked = with_offsets.filter(~col(is_hot_col)).withColumn(
        "row_number", rank_in_bucket
    )
    if not offsets.filter(is_hot_col).isEmpty():
        hot_rows = with_offsets.filter(is_hot_col).drop("row_number")
        sort_key = struct(*order_cols, monotonically_increasing_id())
        hot_snapshot = snapshot(
            hot_rows.select(col(bucket_col), struct("*"), sort_key).toDF(
                "b", "row", "place"
            )
        )
        hot_ranked = with_rank(hot_snapshot, ["b"], [col("place")], "row_number")
        ranked = ranked.unionByName(hot_ranked.select("row.*", "row_number"))
    numbered = ranked.withColumn("row_number", col(offset_col) + col("row_number") - 1)
    return numbered.drop(bucket_col, offset_col, is_hot_col), n_rows
