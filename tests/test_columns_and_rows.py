from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from strataframe.operators import filters, rows, schema
from tests.comparing import assert_rows_equal, collect_tuples

NAN = float("nan")


@pytest.fixture
def homes(table):
    return table(
        "id bigint, `lot.size` double, rooms int, `use code` string, rooms_outlier double",
        [(3, 0.5, 2, "0410", 0.0), (1, 6e13, None, "", 0.0), (2, NAN, 4, None, 1.0)],
    )


def test_columns_are_resolved_by_exact_name(homes):
    assert schema.select_columns(homes, ["lot.size", "id"]).columns == [
        "lot.size",
        "id",
    ]
    assert (
        "lot.size" not in schema.drop_columns(homes, ["lot.size", "lot.size"]).columns
    )
    swapped_df = schema.rename_columns(homes, {"id": "rooms", "rooms": "id"})
    assert swapped_df.columns[:3] == ["rooms", "lot.size", "id"]
    assert schema.columns_with_suffix(homes, "_outlier") == ["rooms_outlier"]


@pytest.mark.parametrize(
    "step", [schema.select_columns, schema.drop_columns, schema.mark_discrete]
)
def test_unknown_column_raises_missing_columns_error(homes, step):
    with pytest.raises(schema.MissingColumnsError, match="attic"):
        step(homes, ["rooms", "attic"])


def test_column_roles_are_inferred_from_types_unless_declared(homes):
    marked_df = schema.mark_discrete(
        schema.set_row_key(homes, "id"), ["id", "lot.size"]
    )
    assert schema.columns_with_role(marked_df, schema.KEY) == ["id"]
    assert schema.columns_with_role(marked_df, schema.DISCRETE) == [
        "lot.size",
        "use code",
    ]
    assert schema.numeric_columns(marked_df) == ["lot.size", "rooms", "rooms_outlier"]
    assert marked_df.dtypes == homes.dtypes
    assert "id" in schema.numeric_columns(schema.clear_row_key(marked_df))


def test_missing_columns_are_added_as_typed_nulls(homes):
    restored_df = schema.add_missing_columns(homes.select("id"), homes.schema)
    assert restored_df.dtypes == homes.dtypes
    assert collect_tuples(restored_df)[0] == (3, None, None, None, None)


def test_filters_exclude_null_and_nan(numbers):
    values_df = numbers([1, 2, 3, None, NAN])
    assert_rows_equal(
        filters.filter_not_missing(values_df, ["x"]), [(1.0,), (2.0,), (3.0,)]
    )
    assert_rows_equal(filters.filter_by_comparison(values_df, "x", ">", 2), [(3.0,)])
    assert_rows_equal(filters.filter_by_comparison(values_df, "x", "<", 2), [(1.0,)])
    assert_rows_equal(
        filters.filter_by_values(values_df, "x", [1, 3]), [(1.0,), (3.0,)]
    )


def test_date_range_includes_entire_end_date(table):
    times = [
        datetime(2016, 12, 31, 23),
        datetime(2017, 12, 31, 23),
        datetime(2018, 1, 1),
        None,
    ]
    sales_df = table("at timestamp_ntz", [(time,) for time in times])
    assert_rows_equal(
        filters.filter_by_date_range(
            sales_df, "at", date(2017, 1, 1), date(2017, 12, 31)
        ),
        [times[1:2]],
    )


def test_latest_per_key_treats_null_as_one_key(table):
    records = [(None, date(2017, 1, 1)), (None, date(2017, 3, 1)), (1, None)]
    latest_df = rows.latest_per_key(table("k int, day date", records), ["k"], "day")
    assert_rows_equal(latest_df, records[1:])


def test_first_per_key_keeps_entire_row_and_sorts_nulls_last(table):
    sales_df = table(
        "k int, day int, note string",
        [
            (1, None, "a"),
            (1, 5, None),
            (1, 7, "c"),
            (2, None, "e"),
            (2, None, "d"),
            (2, None, "d"),
        ],
    )
    first_df = rows.first_per_key(sales_df, ["k"], [col("day")])
    assert_rows_equal(first_df, [(1, 5, None), (2, None, "d")])
    assert_rows_equal(
        rows.first_per_key(first_df, ["k"], [col("day")]), collect_tuples(first_df)
    )


def test_head_orders_by_all_keys(table):
    pairs_df = table("a int, b int", [(2, 1), (1, 9), (None, 5), (1, 3), (1, 4)])
    assert collect_tuples(rows.head(pairs_df, ["a", "b"], 3)) == [
        (None, 5),
        (1, 3),
        (1, 4),
    ]


def test_head_transposed_pads_short_table_with_nulls(homes):
    assert collect_tuples(rows.head_transposed(homes, ["id"], 4))[:4] == [
        ("id", "1", "2", "3", None),
        ("lot.size", "60000000000000", None, "0.5", None),
        ("rooms", None, "4", "2", None),
        ("use code", "", None, "0410", None),
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    ids_df = spark.range(50_000)
    sampled_ids = sorted(
        row[0] for row in collect_tuples(rows.sample_rows(ids_df, ["id"], 2000))
    )
    assert len(set(sampled_ids)) == 2000
    assert sampled_ids[1000] == pytest.approx(25_000, rel=0.1)
    assert_rows_equal(
        rows.sample_rows(ids_df.repartition(7), ["id"], 2000),
        [(i,) for i in sampled_ids],
    )
    assert rows.sample_rows(spark.range(5), ["id"], 2000).count() == 5
