"""Shared fixtures for the Spark session and the source data directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from strataframe.session import build_session
from strataframe.workspace import create_literal_table
from tests.rough_tables import write_dirty_copy

pytest.register_assert_rewrite("tests.comparing", "tests.laws")

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    # Thousands of tiny Spark jobs run faster without the JVM's optimizing JIT compiler.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", _FAST_STARTUP_JVM_OPTIONS)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_table(spark, rows, schema)


@pytest.fixture(scope="session")
def numbers(table):
    """Return a factory that creates a DataFrame with a single double column `x`."""
    return lambda values: table("x double", [(value,) for value in values])


@pytest.fixture(scope="session")
def source_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(source_dir, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(source_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="session")
def database_url(spark):
    """Return the JDBC URL of an embedded in-memory Derby database (no server or open port)."""
    java_system = getattr(spark._jvm, "java.lang.System")
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Lower all size thresholds, so that small tables exercise the large-table code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("strataframe.workspace.SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr("strataframe.workspace.MOST_INLINE_ROWS", 2)
    monkeypatch.setattr("strataframe.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("strataframe.operators.joins.ROWS_PER_SALT", 20)
    monkeypatch.setattr("strataframe.operators.quantiles.MOST_ROWS_TO_SORT", 5)
    monkeypatch.setattr("strataframe.operators.array_sums.MOST_SUMS_TO_FETCH", 0)
