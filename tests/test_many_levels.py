"""Test that encoding jobs keep every level of high-cardinality columns (over 10,000 levels)."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strataframe.plans import customers, listings, property_features
from strataframe.plans.outputs import JobOutputs
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import CUSTOMERS, LISTING_LINES, LOOKUPS, PROPERTIES
from tests.comparing import assert_rows_equal

NUM_ROWS = 10_050
IDS = range(NUM_ROWS)
LEVELS = [f"v{i:05}" for i in IDS]


def assert_last_indicator_is_saved(spark, output_dir, column, key):
    fields = SavedTable(spark, str(output_dir / "fields")).read().toPandas()
    column_fields = fields[fields.column_name == column].sort_values("place")
    assert list(column_fields["name"]) == [f"{column}_{level}" for level in LEVELS[1:]]
    last_field = column_fields.iloc[-1]
    block_df = SavedTable(spark, str(output_dir / f"encoded_{last_field.block}")).read()
    indicator_stats = block_df.groupBy(last_field.field).agg(count("*"), F.max(key))
    assert_rows_equal(
        indicator_stats, [(0, NUM_ROWS - 1, NUM_ROWS - 2), (1, 1, NUM_ROWS - 1)]
    )


def assert_last_row_is_one_hot_encoded(long_df, column, key):
    indicators = long_df.where(
        f"{key} = {NUM_ROWS - 1} and startswith(feature, '{column}')"
    ).toPandas()
    assert (
        len(indicators) == NUM_ROWS - 1
        and (indicators.value == indicators.scaled).all()
    )
    assert list(indicators.feature[indicators.value == 1]) == [f"{column}_{LEVELS[-1]}"]


@pytest.fixture(autouse=True)
def last_block_only(monkeypatch):
    """Patch save_all to check that all encoded blocks are present but write only the last.

    The other blocks have the same structure. The fields table is still written.
    """
    original_save_all = JobOutputs.save_all

    def save_last_block(outputs, tables):
        blocks = [name for name in tables if name.startswith("encoded")]
        assert (
            sum("_v" in name for block in blocks for name in tables[block].columns)
            == NUM_ROWS - 1
        )
        return original_save_all(
            outputs, {name: tables[name] for name in ("fields", blocks[-1])}
        )

    monkeypatch.setattr(JobOutputs, "save_all", save_last_block)


def test_encodes_high_cardinality_land_use_code(spark, source_dir, tmp_path):
    column = "propertycountylandusecode"
    properties = pd.read_parquet(PROPERTIES.path(source_dir)).iloc[[0] * NUM_ROWS]
    properties.assign(id=IDS, **{column: LEVELS}).to_parquet(PROPERTIES.path(tmp_path))
    for lookup in LOOKUPS.values():
        shutil.copy(lookup.path(source_dir), tmp_path)
    encoded = property_features.one_hot_encode(spark, str(tmp_path), str(tmp_path))
    expected_row = (
        NUM_ROWS - 1,
        column,
        "1".zfill(NUM_ROWS - 1),
        f"{column}_{LEVELS[-1]}",
    )
    assert_rows_equal(
        encoded.where(f"id = {NUM_ROWS - 1} and column_name = '{column}'"),
        [expected_row],
    )
    assert_last_indicator_is_saved(spark, tmp_path / "one_hot_encode", column, "id")


def test_encodes_high_cardinality_gender(spark, tmp_path):
    customer_data = {
        "customer_id": IDS,
        "gender": LEVELS,
        **dict.fromkeys(customers.NUMERIC_COLUMNS, 30),
    }
    pd.DataFrame(customer_data).to_parquet(CUSTOMERS.path(tmp_path))
    long_df = customers.mall_prepare_regression(spark, str(tmp_path), str(tmp_path))
    assert_last_row_is_one_hot_encoded(long_df, "gender", "customer_id")
    output_dir = tmp_path / "mall_prepare_regression"
    assert_last_indicator_is_saved(spark, output_dir, "gender", "customer_id")


def test_encodes_high_cardinality_heating_type(spark, tmp_path):
    lines = {"line_no": IDS, "line": [f"1;2;3;4;{level};good;sold" for level in LEVELS]}
    pd.DataFrame(lines).to_parquet(LISTING_LINES.path(tmp_path))
    long_df = listings.listing_prepare_classification(
        spark, str(tmp_path), str(tmp_path)
    )
    assert_last_row_is_one_hot_encoded(long_df, "heating", "line_no")
    output_dir = tmp_path / "listing_prepare_classification"
    assert_last_indicator_is_saved(spark, output_dir, "heating", "line_no")
