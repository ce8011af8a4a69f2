"""Lossless CSV reading and writing, and type inference for CSV files without a schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from strataframe.functions.columns import array_sql, quoted, text_sql
from strataframe.operators.reshape import melt, fill_missing_column_rows
from strataframe.operators.schema import rename_columns, set_row_key

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files cannot be split across tasks, so cap the number of records per file.
WRITE_OPTIONS = {**_DIALECT_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "500000"}

_INTEGER_PATTERN = text_sql(r"\A[+-]?[0-9]+\z")
_NUMBER_PATTERN = text_sql(r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z")
_FITS_BIGINT = "(length(value) < 19 or try_cast(value as bigint) is not null)"

# (SQL predicate, kind, Spark type), ordered from the narrowest type to the widest.
_TYPE_INFERENCE_RULES = (
    (f"value rlike {_INTEGER_PATTERN} and {_FITS_BIGINT}", "integer", "bigint"),
    (
        f"length(value) between 19 and 38 and value rlike {_INTEGER_PATTERN}",
        "integer",
        "decimal(38,0)",
    ),
    (f"length(value) > 38 and value rlike {_INTEGER_PATTERN}", "integer", "double"),
    (f"value rlike {_NUMBER_PATTERN}", "float", "double"),
    ("value is not null", "text", "string"),
)


def read_options() -> dict[str, str]:
    """Return reader options for files written with `WRITE_OPTIONS`.

    Null is written as an empty field and an empty string as `""`. Spark reads both as null by
    default, so `nullValue` is set to a random sentinel that does not occur in the data.
    """
    return {
        **_DIALECT_OPTIONS,
        "lineSep": "\n",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files with headers to a new directory. Fails if the path already exists."""
    df.write.options(**WRITE_OPTIONS, sep=separator).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read files written by `write_csv`, failing on any value that does not match the schema."""
    reader = spark.read.options(**read_options(), sep=separator, mode="FAILFAST")
    return reader.schema(schema).csv(path)


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    row_key: str = "row_key",
    *,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read CSV files with a header as string columns, treating empty fields as null.

    An unnamed first column becomes the row key. A record with too many or too few fields fails the
    read instead of being truncated or padded. Set `line_breaks_in_fields=False` if no field
    contains a line break, so that large files can be split across tasks.
    """
    reader = spark.read.options(**_DIALECT_OPTIONS, multiLine=line_breaks_in_fields)
    df = reader.csv(path, sep=separator, mode="FAILFAST")
    if df.columns[:1] != ["_c0"]:
        return df
    return set_row_key(rename_columns(df, {"_c0": row_key}), row_key)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values, in a single pass.

    `kind` is the narrowest of `integer`, `float` and `text` that fits all values, or null if the
    column has no non-null values. `dtype` is a Spark type that can hold them. Spark's built-in
    schema inference is not used because it parses codes such as `010D` as numbers.
    """
    predicates, kinds, dtypes = zip(*_TYPE_INFERENCE_RULES)
    when_clauses = " ".join(
        f"when {predicate} then {index}" for index, predicate in enumerate(predicates)
    )
    column_stats = (
        melt(df, df.columns, dtype="string", with_missing=True)
        .groupBy("column_name")
        .agg(
            expr(f"max(case {when_clauses} end) as width"),
            expr("count(value) as non_null"),
            expr("count(*) as row_count"),
        )
    )
    return fill_missing_column_rows(
        column_stats, df.columns, ["non_null", "row_count"]
    ).selectExpr(
        "column_name",
        f"get({array_sql(map(text_sql, kinds))}, width) as kind",
        f"coalesce(get({array_sql(map(text_sql, dtypes))}, width), 'string') as dtype",
        "non_null",
        "row_count",
    )


def cast_to_inferred_types(df: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast string columns to the types returned by `infer_column_types`."""
    dtypes = dict(inferred_types.select("column_name", "dtype").collect())
    return df.selectExpr(
        *[
            f"cast({quoted(name)} as {dtypes[name]}) as {quoted(name)}"
            for name in df.columns
        ]
    )
