"""Column expressions and joins shared by the corpus operators, all in native Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.operators.joins import fits_broadcast

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def hash_text(text: Column) -> Column:
    """Return a 16-byte hash of the text (truncated SHA-256)."""
    return unhex(substring(sha2(text, 256), 1, 32))


def hash_row(*cols: Column) -> Column:
    """Return a 16-byte hash of the given columns. Null hashes differently from any other value."""
    hashes = [coalesce(sha2(col.cast("string"), 256), lit("")) for col in cols]
    return hash_text(concat_ws(",", *hashes))


def hash_uniform(seed: int, *cols: Column) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark would otherwise re-evaluate it for each element inside a higher-order function's lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_narrow_table(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a wide DataFrame to `lookup`, a narrow materialized table with a `key` column.

    The lookup table is broadcast if it is small enough. Otherwise a shuffle hash join avoids
    sorting the wide rows, and adaptive query execution splits partitions skewed by a hot key.
    """
    aliases = {name: unique_column_name(df, name) for name in lookup.columns}
    renamed = lookup.toDF(*aliases.values()).hint(
        "broadcast" if fits_broadcast(lookup) else "shuffle_hash"
    )
    joined = df.withColumn(aliases["key"], key).join(renamed, aliases["key"], how)
    lookup_cols = {
        name: quoted_col(alias) for name, alias in aliases.items() if name != "key"
    }
    return joined.withColumns(lookup_cols).drop(*aliases.values())
