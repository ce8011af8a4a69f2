"""Strict parsing of delimited text that flags malformed lines without affecting other lines.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers, so it cannot report which
lines are invalid or why. Here a field must either contain no quotes or separators, or be fully
enclosed in double quotes with inner quotes doubled. Values are never trimmed, and empty values are
parsed as null.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    split,
    when,
)

from strataframe.functions.columns import quote_identifiers, array_sql, prevent_inlining

OK = "ok"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Integers of up to 15 digits are exactly representable in both types.
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,15}\z",
    "double": r"\A-?[0-9]{1,15}(\.[0-9]+)?\z",
}


@dataclass(frozen=True)
class DelimitedLayout:
    """A line's schema (ordered `bigint`, `double` or `string` fields) and field separator."""

    types: Mapping[str, str]
    separator: str = ";"

    def __post_init__(self) -> None:
        unsupported_types = set(self.types.values()) - {"string", *_NUMBER_PATTERNS}
        if unsupported_types or len(self.separator) != 1:
            raise ValueError(
                "Use bigint, double or string fields and a one-character separator"
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and parse text files, adding each line's source `file` and a sortable `position`."""
        position_expr = "struct(_metadata.file_block_start, monotonically_increasing_id()) as position"
        lines = spark.read.text(path).selectExpr(
            "_metadata.file_path file", position_expr, "value line"
        )
        return self.parse(lines)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the `line` column of a batch or streaming DataFrame into `status` and typed fields.

        The status is `skipped` (an empty line or a header), `bad_shape`, `bad_number` or `ok`.
        The fields are null unless the status is `ok`.
        """
        line = col("line")
        raw_values = {
            name: get("_texts", index) for index, name in enumerate(self.types)
        }
        invalid_number_checks = [
            ~raw_values[name].rlike(_NUMBER_PATTERNS[dtype])
            for name, dtype in self.types.items()
            if dtype in _NUMBER_PATTERNS
        ]
        status = (
            when(
                line.isNull() | line.isin("", self.separator.join(self.types)), SKIPPED
            )
            .when(col("_texts").isNull(), BAD_SHAPE)
            .when(reduce(or_, invalid_number_checks, lit(False)), BAD_NUMBER)
            .otherwise(OK)
        )
        typed_fields = [
            when(col("status") == OK, raw_values[name].try_cast(dtype)).alias(name)
            for name, dtype in self.types.items()
        ]
        return (
            lines.withColumn("_fields", prevent_inlining(self._fields(line)))
            .withColumn("_texts", prevent_inlining(self._texts()))
            .withColumn("status", prevent_inlining(status))
            .select(*quote_identifiers(lines.columns), "status", *typed_fields)
        )

    def _fields(self, line: Column) -> Column:
        """Split a line into fields, keeping quotes. Returns null for a malformed quoted line."""
        separator = re.escape(self.separator)
        field_pattern = f'"(?:[^"]++|"")*+"|[^"{separator}]*+'
        terminated_line = concat(line, lit(self.separator))
        return when(~line.contains('"'), split(line, separator)).when(
            terminated_line.rlike(
                rf"\A(?:(?:{field_pattern}){separator}){{{len(self.types)}}}\z"
            ),
            regexp_extract_all(terminated_line, lit(f"({field_pattern}){separator}")),
        )

    def _texts(self) -> Column:
        """Unquote the values in `_fields`. Returns null if their count differs from the layout."""
        value_exprs = (
            _unquote_sql(f"get(_fields, {index})") for index in range(len(self.types))
        )
        return expr(
            f"if(array_size(_fields) = {len(self.types)}, {array_sql(value_exprs)}, null)"
        )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""case when {field} in ('', '""') then null """
        f"""when startswith({field}, '"') then {unquoted} else {field} end"""
    )
