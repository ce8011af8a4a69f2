"""Schema helpers for selecting columns by name, type and role. None triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from strataframe.functions.columns import quote_identifiers, quoted_col, quoted

KEY = "key"
DISCRETE = "discrete"
CONTINUOUS = "continuous"
_ROLE_METADATA_KEY = "role"

_TYPE_KINDS = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    (DateType, "date"),
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    table: DataFrame, names: Iterable[str], label: str = "The table"
) -> None:
    """Raise an error listing all missing columns, since some Spark methods silently ignore them."""
    missing_cols = sorted(set(names) - set(table.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"{label} lacks the columns: {', '.join(missing_cols)}"
        )


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(table, names)
    return table.selectExpr(*quote_identifiers(names))


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Duplicate names are allowed; unknown names raise an error."""
    require_columns(table, names)
    return table.drop(*names)


def rename_columns(table: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two names can be swapped."""
    require_columns(table, new_names)
    return table.toDF(*[new_names.get(name, name) for name in table.columns])


def add_missing_columns(table: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of `schema` that is missing from the table."""
    missing_fields = [field for field in schema if field.name not in table.columns]
    return table.selectExpr(
        "*",
        *[
            f"cast(null as {f.dataType.simpleString()}) as {quoted(f.name)}"
            for f in missing_fields
        ],
    )


def set_row_key(table: DataFrame, *names: str) -> DataFrame:
    """Mark the named columns as the row key, replacing any existing key."""
    return _assign_role(clear_row_key(table), names, KEY)


def clear_row_key(table: DataFrame) -> DataFrame:
    """Remove the key role from the row key columns."""
    return _assign_role(table, columns_with_role(table, KEY), None)


def mark_discrete(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Mark the named non-key columns as categorical without changing their types or values."""
    keys = columns_with_role(table, KEY)
    return _assign_role(table, [name for name in names if name not in keys], DISCRETE)


def _assign_role(table: DataFrame, names: Sequence[str], role: str | None) -> DataFrame:
    updated_cols = {}
    for field in resolve_fields(table, names):
        metadata = {
            key: value
            for key, value in field.metadata.items()
            if key != _ROLE_METADATA_KEY
        }
        metadata |= {_ROLE_METADATA_KEY: role} if role else {}
        updated_cols[field.name] = quoted_col(field.name).alias(
            field.name, metadata=metadata
        )
    if not updated_cols:
        return table
    return table.select(
        *[updated_cols.get(name, quoted(name)) for name in table.columns]
    )


def get_column_role(field: StructField) -> str:
    """Return a column's declared role, defaulting to continuous if numeric, otherwise discrete."""
    return field.metadata.get(
        _ROLE_METADATA_KEY, CONTINUOUS if is_numeric(field) else DISCRETE
    )


def get_logical_type(field: StructField) -> str:
    """Return `integer`, `float`, `text` or `date`, falling back to Spark's type name."""
    matches = (
        logical_type
        for spark_type, logical_type in _TYPE_KINDS
        if isinstance(field.dataType, spark_type)
    )
    return next(matches, field.dataType.simpleString())


def is_numeric(field: StructField) -> bool:
    """Return whether a column's declared type is numeric."""
    return isinstance(field.dataType, NumericType)


def columns_with_role(table: DataFrame, role: str) -> list[str]:
    """Return the names of columns with the given role: `KEY`, `DISCRETE` or `CONTINUOUS`."""
    return [field.name for field in table.schema if get_column_role(field) == role]


def columns_with_suffix(table: DataFrame, suffix: str) -> list[str]:
    """Return the column names that end with `suffix`."""
    return [name for name in table.columns if name.endswith(suffix)]


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of numeric columns, excluding the row key."""
    return [field.name for field in resolve_fields(table) if is_numeric(field)]


def resolve_fields(
    table: DataFrame, names: Sequence[str] | None = None
) -> list[StructField]:
    """Return the schema fields of the named columns, or of all non-key columns by default."""
    if names is None:
        return [field for field in table.schema if get_column_role(field) != KEY]
    require_columns(table, names)
    return [table.schema[name] for name in names]
