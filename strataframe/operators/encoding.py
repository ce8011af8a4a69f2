"""One-hot encoding that drops each column's first level and supports any cardinality.

Levels are stored in a lookup table. A join maps each value to the 1-based index of its indicator
(`place`), and all other outputs are derived from that index.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    overlay,
    repeat,
    sequence,
    when,
)

from strataframe.functions.columns import quote_identifiers, cast_sql, quoted, text_sql
from strataframe.operators.joins import join_lookup
from strataframe.operators.ranking import with_rank
from strataframe.operators.reshape import melt
from strataframe.operators.schema import DISCRETE, columns_with_role, is_numeric
from strataframe.workspace import create_literal_table, materialize_stats

# Maximum indicator columns per output block. Query planning is slow for very wide tables.
BLOCK_COLUMNS = 500


@dataclass(frozen=True)
class Indicator:
    """The binary indicator column for one level.

    `name` is `<column>_<level>`. `field` is the column name in the encoded table, with a suffix
    such as `_2` on collision, since Spark column names are case-insensitive (`Male` vs. `MALE`).
    """

    column_name: str
    place: int
    name: str
    field: str
    block: int

    def sql(self) -> str:
        """Return the indicator's SQL expression over the output of `OneHotEncoder.placed`."""
        return f"int({quoted(self.column_name)} = {self.place})"


@dataclass(frozen=True)
class OneHotEncoder:
    """A fitted one-hot encoder. First, missing and unseen levels are encoded as all zeros.

    `levels` has one row per indicator: `column_name`, `value`, `place` and `name`. `widths` holds
    the indicator count per column, and `reserved` holds the names that indicators must not use.
    """

    levels: DataFrame
    widths: Mapping[str, int]
    reserved: frozenset[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        prefixed: bool = True,
    ) -> OneHotEncoder:
        """Fit the levels of the given columns (default: all discrete columns) in a single pass.

        Levels are sorted by code point, or numerically for numeric columns. If `prefixed` is false,
        indicator names omit the column prefix.
        """
        columns = columns_with_role(df, DISCRETE) if columns is None else columns
        if columns:
            distinct_df = melt(df, columns, dtype="string").distinct()
        else:
            distinct_df = create_literal_table(
                df.sparkSession, [], "column_name string, value string"
            )
        numeric_cols = [name for name in columns if is_numeric(df.schema[name])]
        numeric_value = when(
            col("column_name").isin(numeric_cols), col("value").try_cast("double")
        )
        ranked_df = with_rank(
            distinct_df, ["column_name"], [numeric_value, col("value")], "rank"
        )
        name_sql = "concat(column_name, '_', value)" if prefixed else "value"
        retained_df = ranked_df.filter("rank > 1")
        levels = materialize_stats(
            retained_df.selectExpr(
                "column_name", "value", "rank - 1 place", f"{name_sql} name"
            )
        )
        counts = dict(levels.groupBy("column_name").count().collect())
        widths = {name: counts.get(name, 0) for name in columns}
        return cls(levels, widths, frozenset(map(str.lower, df.columns)))

    @cached_property
    def indicators(self) -> list[Indicator]:
        """The wide table's indicator schema, collected lazily as only wide outputs need it."""
        column_order = list(self.widths)
        used_names = set(self.reserved)
        rows = self.levels.select("column_name", "place", "name").collect()
        rows.sort(key=lambda row: (column_order.index(row.column_name), row.place))
        return [
            Indicator(
                *row,
                _reserve_unique_name(row.name, used_names),
                position // BLOCK_COLUMNS + 1,
            )
            for position, row in enumerate(rows)
        ]

    @property
    def names_by_field(self) -> dict[str, str]:
        """A mapping from each encoded column name to its original indicator name."""
        return {indicator.field: indicator.name for indicator in self.indicators}

    def field_table(self) -> DataFrame:
        """Return one metadata row per `Indicator`, to be saved alongside the wide table."""
        schema = (
            "column_name string, place bigint, name string, field string, block int"
        )
        return create_literal_table(
            self.levels.sparkSession, map(astuple, self.indicators), schema
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Replace each value in the encoded columns with its indicator index, or 0 if none."""
        indexed_df = df
        for field in [df.schema[name] for name in self.widths]:
            column_levels = self.levels.filter(col("column_name") == field.name)
            keyed_df = indexed_df.withColumn("_level", expr(cast_sql(field, "string")))
            joined_df = join_lookup(
                keyed_df,
                column_levels.selectExpr("value _level", "place _place"),
                ["_level"],
            )
            index = coalesce("_place", lit(0))
            indexed_df = joined_df.withColumn(field.name, index).drop(
                "_level", "_place"
            )
        return indexed_df

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with their indicators. Use `blocks` for high cardinality."""
        passthrough_cols = [name for name in df.columns if name not in self.widths]
        return _expand_indicator_columns(
            self.placed(df), passthrough_cols, self.indicators, Indicator.sql
        )

    def blocks(
        self,
        name: str,
        indexed_df: DataFrame,
        keys: Sequence[str],
        value_sql: Callable[[Indicator], str] = Indicator.sql,
    ) -> dict[str, DataFrame]:
        """Expand the output of `placed` into wide tables named `name`, `name_2` and so on.

        The first table includes all non-encoded columns, and the rest include `keys`.
        """
        passthrough_cols = [
            column for column in indexed_df.columns if column not in self.widths
        ]
        tables = {
            name: _expand_indicator_columns(
                indexed_df, passthrough_cols, self.indicators[:BLOCK_COLUMNS], value_sql
            )
        }
        for start in range(BLOCK_COLUMNS, len(self.indicators), BLOCK_COLUMNS):
            block = self.indicators[start : start + BLOCK_COLUMNS]
            tables[f"{name}_{block[0].block}"] = _expand_indicator_columns(
                indexed_df, keys, block, value_sql
            )
        return tables

    def with_active(self, indexed_df: DataFrame) -> DataFrame:
        """Add `<column>_active`, the name of the indicator set to 1, to the output of `placed`."""
        for column in self.widths:
            column_levels = self.levels.filter(col("column_name") == column).select(
                "place", "name"
            )
            indexed_df = join_lookup(
                indexed_df, column_levels.toDF(column, f"{column}_active"), [column]
            )
        return indexed_df

    def cells(self, indexed_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Convert the output of `placed` to long format, with one row per input row and indicator.

        The result contains `id_cols`, `column_name`, `place`, `name` and `value`.
        """
        long_df = melt(
            indexed_df,
            list(self.widths),
            id_cols,
            into=("column_name", "_own"),
            dtype="bigint",
        )
        indices = explode(sequence(lit(1).cast("bigint"), self._width()))
        exploded_df = long_df.filter(self._width() > 0).withColumn("place", indices)
        joined_df = join_lookup(
            exploded_df, self.levels.drop("value"), ["column_name", "place"], "inner"
        )
        return joined_df.withColumn("value", expr("double(place = _own)")).drop("_own")

    def spell(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Encode values as bit strings with a fixed schema: one row per key and `column_name`.

        `indicators` has one character per indicator, and `active` names the indicator set to 1.
        """
        zeros = repeat(lit("0"), self._width())
        long_df = melt(df, list(self.widths), keys, dtype="string", with_missing=True)
        return join_lookup(long_df, self.levels, ["column_name", "value"]).select(
            *quote_identifiers(keys),
            "column_name",
            coalesce(overlay(zeros, lit("1"), "place"), zeros).alias("indicators"),
            col("name").alias("active"),
        )

    def _width(self) -> Column:
        entries = (f"{text_sql(name)}, {width}" for name, width in self.widths.items())
        return expr(f"map({', '.join(entries)})[column_name]")


def _expand_indicator_columns(
    indexed_df: DataFrame,
    passthrough_cols: Sequence[str],
    indicators: Sequence[Indicator],
    value_sql: Callable[[Indicator], str],
) -> DataFrame:
    indicator_exprs = [
        f"{value_sql(indicator)} as {quoted(indicator.field)}"
        for indicator in indicators
    ]
    return indexed_df.selectExpr(*quote_identifiers(passthrough_cols), *indicator_exprs)


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    # The name comes from the data, and Spark substitutes `${setting}` even in quoted identifiers.
    name = name.replace("${", "$_{")
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name
