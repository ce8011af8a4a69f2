"""Row selection: deduplication by key, previews and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, struct, transform, when, xxhash64

from strataframe.functions.columns import (
    quote_identifiers,
    quoted_col,
    is_float,
    nan_to_null_sql,
    quoted,
    text_sql,
)
from strataframe.functions.text import format_plain_decimal

DEFAULT_SEED = 123


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each key with its latest date. Null keys are grouped like any other value."""
    return df.groupBy(*quote_identifiers(keys)).agg(
        F.max(quoted_col(date_col)).alias(date_col)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by` (ascending, nulls last).

    Map-side aggregation keeps one candidate per key in each task, so hot keys do not skew the
    shuffle. Remaining ties are broken by the row's values, never by file order.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    sort_keys = [sort_key for col in order_by for sort_key in (col.isNull(), col)]
    candidate = struct(
        *[
            sort_key.alias(f"_order_{position}")
            for position, sort_key in enumerate(sort_keys)
        ],
        *quote_identifiers(non_key_cols),
    )
    deduplicated_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.min(candidate).alias("_first")
    )
    return deduplicated_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_first.{quoted(name)}"
            for name in df.columns
        ]
    )


def head(df: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the `num_rows` rows with the smallest keys.

    The leading key is scanned first to find an upper bound, so the other columns are read only
    where needed.
    """
    leading_key = quoted_col(keys[0])
    upper_bound = (
        df.select(leading_key)
        .orderBy(leading_key)
        .limit(num_rows)
        .agg(F.max(leading_key))
        .first()[0]
    )
    return (
        df.filter(leading_key.isNull() | (leading_key <= upper_bound))
        .orderBy(*quote_identifiers(keys))
        .limit(num_rows)
    )


def head_transposed(df: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Transpose `head` into `column_name` and string columns `row_1`, `row_2` and so on."""
    keys_sql = ", ".join(quote_identifiers(keys))
    values_sql = ", ".join(f"string({nan_to_null_sql(field)})" for field in df.schema)
    metadata_sql = ", ".join(
        f"struct({position} as position, {text_sql(field.name)} as column_name, "
        f"{is_float(field)} as is_float)"
        for position, field in enumerate(df.schema)
    )

    def format_value(row: Column) -> Column:
        text = row["texts"][F.col("position")]
        return when(
            F.col("is_float"), format_plain_decimal(text.try_cast("double"))
        ).otherwise(text)

    return (
        head(df, keys, num_rows)
        .selectExpr(
            f"sort_array(collect_list(struct({keys_sql}, array({values_sql}) as texts))) as rows"
        )
        .selectExpr("rows", f"inline(array({metadata_sql}))")
        .select("column_name", transform("rows", format_value).alias("cells"))
        .select(
            "column_name",
            *[get("cells", i).alias(f"row_{i + 1}") for i in range(num_rows)],
        )
    )


def seeded_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudo-random bigint that depends only on the row key, seed and salt.

    The hash is stable across retries, row order and file layout. Different salts give independent
    hashes, so sampling from a split is not biased by the split assignment.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *quote_identifiers(keys))


def hash_to_uniform(row_hash: Column) -> Column:
    """Map a signed 64-bit hash to a uniform value between 0 and 1."""
    return row_hash / 2.0**64 + 0.5


def sample_rows(
    df: DataFrame, keys: Sequence[str], num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly `num_rows` rows by unique key, or all rows if there are fewer.

    The rows with the lowest hashes are selected. A pre-filter sends only about twice the required
    rows to the final sort, regardless of the task count. The probability that it keeps too few is
    below 1e-40.
    """
    row_hash = seeded_hash(keys, seed, "sample")
    fraction = (2 * num_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_to_uniform(row_hash) <= fraction)
        .orderBy(row_hash, *quote_identifiers(keys))
        .limit(num_rows)
    )
