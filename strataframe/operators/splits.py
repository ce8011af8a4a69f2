"""Deterministic train, validation and test splits.

Rows are assigned by hashing their key with the seed, so the same input gives the same split across
runs and retries, regardless of row order or file layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from strataframe.functions.columns import quote_identifiers
from strataframe.operators.joins import with_group_stats
from strataframe.operators.quantiles import values_at_ranks
from strataframe.operators.reshape import melt
from strataframe.operators.rows import DEFAULT_SEED, hash_to_uniform, seeded_hash
from strataframe.operators.schema import drop_columns, select_columns

TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")

# Hold out 20% of all rows for testing and 25% of the rest for validation: a 60/20/20 split.
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.25


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    stratify: Sequence[str] = (),
    *,
    test_share: float = TEST_FRACTION,
    validate_share: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `split` column with exact split sizes, optionally stratified by `stratify`.

    `test_share` of the rows go to test and `validate_share` of the rest to validation, both rounded
    up. `keys` must be unique. The rows are not shuffled: the two hash thresholds between splits are
    computed like quantiles, and each row's hash is compared against them.
    """
    _validate_fractions(test_share, validate_share)
    row_hash = seeded_hash(keys, seed, "split")
    test_size = _ceil_fraction_sql("n", test_share)
    validation_size = _ceil_fraction_sql(f"(n - {test_size})", validate_share)
    threshold_ranks = {
        "_last_test": f"{test_size} - 1",
        "_last_validate": f"{test_size} + {validation_size} - 1",
    }

    hashes_df = melt(
        df.withColumn("_draw", row_hash), ["_draw"], stratify, dtype="bigint"
    )
    rank_values_df = values_at_ranks(
        hashes_df, [*stratify, "column_name"], threshold_ranks
    )
    thresholds_df = rank_values_df.select(
        *quote_identifiers(stratify), *threshold_ranks
    )
    split = _assign_split(row_hash, col("_last_test"), col("_last_validate"))
    return (
        with_group_stats(df, thresholds_df, stratify)
        .withColumn("split", split)
        .drop(*threshold_ranks)
    )


def split_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    *,
    test_share: float = TEST_FRACTION,
    validate_share: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `split` column based only on the hash of each row's key.

    Split sizes are subject to sampling error, but assignments stay stable as the table grows, no
    fitting is needed, and streaming DataFrames are supported.
    """
    _validate_fractions(test_share, validate_share)
    uniform_hash = hash_to_uniform(seeded_hash(keys, seed, "split"))
    holdout_fraction = test_share + (1 - test_share) * validate_share
    return df.withColumn(
        "split", _assign_split(uniform_hash, lit(test_share), lit(holdout_fraction))
    )


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("Shares must lie from 0 to 1")


def _ceil_fraction_sql(count_sql: str, fraction: float) -> str:
    """Return integer SQL for `ceil(count * fraction)`, since 0.07 * 100 > 7 in floating point."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(100_000).as_integer_ratio()
    )
    return f"(({count_sql} * {numerator} + {denominator - 1}) div {denominator})"


def _assign_split(
    row_hash: Column, test_threshold: Column, validation_threshold: Column
) -> Column:
    return (
        when(row_hash <= test_threshold, TEST)
        .when(row_hash <= validation_threshold, VALIDATE)
        .otherwise(TRAIN)
    )


def is_train_row() -> Column:
    """Return a predicate that matches rows in the train split."""
    return col("split") == TRAIN


def separate_splits(df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per split, without the `split` column."""
    return {name: df.filter(col("split") == name).drop("split") for name in SPLITS}


def split_features_and_target(
    df: DataFrame, keys: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Return one DataFrame without the target and another with only the keys and target."""
    return drop_columns(df, [target]), select_columns(df, [*keys, target])
