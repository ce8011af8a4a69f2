"""Helpers for loading expected and saved tables and comparing them regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strataframe.sources.saved import SavedTable
from strataframe.specifications import expand_sql_fragments


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `source_dir`."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def query_frame(
    sql: str, source_dir: str, arrow: bool = False
) -> pd.DataFrame | pa.Table:
    """Expand shared SQL fragments and run the query, returning a pandas DataFrame by default."""
    result = run_sql(expand_sql_fragments(sql), source_dir)
    return result if arrow else result.to_pandas()


def read_job_outputs(spark: SparkSession, job_dir: Path) -> dict[str, pd.DataFrame]:
    """Read every table saved in a job's output directory, keyed by table name."""
    tables = {path.name: SavedTable(spark, str(path)) for path in job_dir.iterdir()}
    return {
        name: table.read().toPandas()
        for name, table in tables.items()
        if table.latest()
    }


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], within=1e-9
) -> None:
    """Assert that rows match in any order. `within` is the relative or absolute float tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_tuples(actual), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, within) for a, b in zip(actual_row, expected_row)
        )
        assert is_match, f"{actual_row} != {expected_row}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_tuples(expected), within=1e-8)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object, within: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=within, abs_tol=within)
    return a == b
