"""Joins that handle data skew, where one join key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from strataframe.functions.columns import (
    quote_identifiers,
    quoted_col,
    aliased_exprs,
    quoted,
)
from strataframe.operators.schema import rename_columns
from strataframe.workspace import (
    cached,
    estimate_size_bytes,
    is_broadcastable,
    materialize_stats,
)

# A key with fewer rows than this on one side is not worth salting.
ROWS_PER_SALT = 100_000

# Sampling fraction for hot key detection. A hot key missed by the sample is still joined correctly,
# either by a single task or by Spark's adaptive skew join handling.
PROBE_FRACTION = 0.002

# Each group's levels are hashed into this many blocks, and each block pair is joined in one task.
_NUM_BLOCKS = 8


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    left_like: DataFrame | None = None,
    right_is_unique: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting keys that are hot on either side.

    Each hot key is distributed across tasks in proportion to its row count, and only its matching
    rows on the other side are replicated. Sampling is skipped if Spark will broadcast a side.
    Pass `left_like` to sample it instead of a `left` that is streaming or expensive to compute.
    Set `right_is_unique` to skip sampling a right side that has one row per key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    left_to_sample = left if left_like is None else left_like
    can_broadcast_left = how == "inner" and not left.isStreaming
    if fits_broadcast(right) or (can_broadcast_left and fits_broadcast(left)):
        return equi_join(left, right, keys, how, match_nulls=match_nulls)
    if not match_nulls:
        right = right.filter(" and ".join(f"{quoted(key)} is not null" for key in keys))
    hot_keys_df = _find_hot_keys(
        left_to_sample, right.limit(0) if right_is_unique else right, keys
    )
    if hot_keys_df.isEmpty():
        return equi_join(left, right, keys, how, match_nulls=match_nulls)

    salt_cols = ["_left_salt", "_right_salt"]
    salted_left = _add_salt_columns(
        left, hot_keys_df, keys, scatter="_left_salt", repeat="_right_salt"
    )
    salted_right = _add_salt_columns(
        right, hot_keys_df, keys, scatter="_right_salt", repeat="_left_salt"
    )
    salted_right = salted_right.drop("_left_salts", "_right_salts").withColumn(
        "_met", lit(True)
    )
    joined_df = equi_join(
        salted_left, salted_right, [*keys, *salt_cols], how, match_nulls=match_nulls
    )
    # A replicated left row always has a match under some salt, so drop its unmatched replicas.
    joined_df = joined_df.filter("_met or coalesce(_right_salts, 1) = 1")
    return joined_df.drop(*salt_cols, "_left_salts", "_right_salts", "_met")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key with the number of salts it needs on each side.

    The target row count per salt is at least a quarter of an average shuffle partition. Each side
    therefore has at most four hot keys per partition, which bounds the result without truncation.
    """
    max_hot_keys = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sampled_df = df.select(*quote_identifiers(keys)).sample(PROBE_FRACTION, seed=0)
        return sampled_df.withColumn("_is_left", lit(is_left))

    count_exprs = {
        "_left_salts": "count_if(_is_left)",
        "_right_salts": "count_if(not _is_left)",
    }
    grouped_samples = (
        sample_keys(left, True)
        .union(sample_keys(right, False))
        .groupBy(*quote_identifiers(keys))
    )
    with cached(grouped_samples.agg(*aliased_exprs(count_exprs))) as counts_df:
        totals = counts_df.agg(*map(F.sum, count_exprs)).first()
        thresholds = [
            max(PROBE_FRACTION * ROWS_PER_SALT, (total or 0) / max_hot_keys)
            for total in totals
        ]
        salt_counts = {
            count_col: expr(f"int(greatest(ceil({count_col} / {threshold}), 1))")
            for count_col, threshold in zip(count_exprs, thresholds)
        }
        # Materialize so that both join sides and any task retries see the same hot keys.
        return materialize_stats(
            counts_df.withColumns(salt_counts).filter(
                "_left_salts > 1 or _right_salts > 1"
            )
        )


def _add_salt_columns(
    df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    scatter: str,
    repeat: str,
) -> DataFrame:
    salted_df = equi_join(df, broadcast(hot_keys_df), keys, "left", match_nulls=True)
    salt_sql = "0"
    if not hot_keys_df.filter(f"{scatter}s > 1").isEmpty():
        # Hashing the partition ID spreads duplicate rows across salts. Unlike a random number, the
        # hash does not depend on row order, so a retried task assigns each row the same salt.
        hash_sql = f"xxhash64({', '.join(quote_identifiers(df.columns))}, spark_partition_id())"
        salt_sql = f"if({scatter}s > 1, int(pmod({hash_sql}, {scatter}s)), 0)"
    all_salts_sql = f"explode(sequence(0, coalesce({repeat}s, 1) - 1))"
    return salted_df.withColumn(scatter, expr(salt_sql)).withColumn(
        repeat, expr(all_salts_sql)
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared key columns, keeping the left table's columns first and in order."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " and ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(rename_columns(right, aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    left_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if is_broadcastable(lookup_df):
        return equi_join(df, broadcast(lookup_df), keys, how, match_nulls=match_nulls)
    return salted_join(
        df,
        lookup_df,
        keys,
        how,
        match_nulls=match_nulls,
        left_like=left_like,
        right_is_unique=True,
    )


def with_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's statistics to its rows using a null-safe join.

    `stats_df` has one row per group and is computed once. If `by` is empty, its single row is added
    as literal columns.
    """
    if by:
        return join_lookup(df, materialize_stats(stats_df), by, match_nulls=True)
    row = stats_df.first()
    return df.withColumns(
        {
            field.name: lit(row[field.name] if row else None).cast(field.dataType)
            for field in stats_df.schema
        }
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join of two DataFrames that each have one row per key."""
    return left.join(right, list(keys), "full")


def build_level_pairs(
    levels_df: DataFrame, group_cols: Sequence[str] = (), order_col: str = "level"
) -> DataFrame:
    """Self-join a per-level summary to produce each unordered pair of levels within a group.

    Columns not in `group_cols` appear twice: as `<name>_a` for the level that sorts first by
    `order_col`, and as `<name>_b` for the other. Only summaries are paired, never raw rows, and
    each group's pairs are generated across multiple tasks.
    """
    value_cols = [name for name in levels_df.columns if name not in group_cols]
    block_id = pmod(xxhash64(quoted_col(order_col)), lit(_NUM_BLOCKS)).cast("int")
    all_block_ids = explode(sequence(lit(0), lit(_NUM_BLOCKS - 1)))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated_df = levels_df.withColumn(f"_block_{suffix}", block_id).withColumn(
            f"_block_{other_suffix}", all_block_ids
        )
        return rename_columns(
            replicated_df, {name: f"{name}_{suffix}" for name in value_cols}
        )

    join_keys = [*group_cols, "_block_a", "_block_b"]
    pairs_df = equi_join(
        build_join_side("a", "b"),
        build_join_side("b", "a"),
        join_keys,
        match_nulls=True,
    )
    return pairs_df.filter(
        quoted_col(f"{order_col}_a") < quoted_col(f"{order_col}_b")
    ).drop("_block_a", "_block_b")
