from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataframe.operators.schema import MissingColumnsError
from strataframe.plans.exports import import_csv
from strataframe.sources import csv_files
from strataframe.sources.delimited import DelimitedLayout
from strataframe.sources.merge_rule import MergeRule
from strataframe.sources.merged import UpsertTable
from strataframe.sources.saved import SavedTable
from strataframe.sources.tables import CUSTOMERS
from tests.comparing import assert_rows_equal, collect_tuples

# Synthetic test data: strings that commonly break CSV writers and readers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded\t",
    "0410",
    "null",
    "\\N",
    '""',
    '"',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rmac",
    "dos\r\nlines\r\n",
    "#not a comment",
    "Cañón 🏠",
    "x" * 50_000,
]


def assert_csv_round_trip(spark, table, output_dir, texts):
    rows = [(text, i, text) for i, text in enumerate(texts)] + [(None, None, None)]
    df = table("first string, id int, last string", rows)
    csv_files.write_csv(df, str(output_dir / "out"))
    assert_rows_equal(
        csv_files.read_csv(spark, str(output_dir / "out"), df.schema), rows
    )


def test_csv_round_trips_edge_case_strings(spark, table, tmp_path):
    assert_csv_round_trip(spark, table, tmp_path, EDGE_CASE_TEXTS)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" ,;\"\\\r\n\t#a'é") | st.none(), min_size=100))
def test_csv_round_trips_arbitrary_special_characters(
    spark, table, tmp_path_factory, texts
):
    assert_csv_round_trip(spark, table, tmp_path_factory.mktemp("csv"), texts)


def test_csv_round_trips_numbers_and_dates_exactly(spark, table, tmp_path):
    rows = [(2**63 - 1, 0.1 + 0.2, date(2017, 12, 31)), (None, 60371066461001.0, None)]
    versioned_table = SavedTable(spark, str(tmp_path), "csv")
    versioned_table.write(table("n bigint, x double, day date", rows))
    assert_rows_equal(SavedTable(spark, str(tmp_path)).read(), rows, within=0)


def test_column_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ',whole,huge,real,code,blank,note\r\n1,007,1,1,0410,,"a,\r\nb"\r\n'
        f'2,-3,{10**25},04E2,010D,"",5\r\n',
        newline="",
    )
    inferred_types_df = import_csv(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert {row.column_name: row[1:] for row in inferred_types_df.collect()} == {
        **dict.fromkeys(["row_key", "whole", "huge"], ("integer", 2, 2)),
        **dict.fromkeys(["code", "note"], ("text", 2, 2)),
        "real": ("float", 2, 2),
        "blank": (None, 0, 2),
    }
    typed_df = SavedTable(spark, str(tmp_path / "import_csv" / "typed")).read()
    assert collect_tuples(typed_df)[1] == (2, -3, 10**25, 400.0, "010D", None, "5")


def test_csv_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv_files.read_csv_as_text(spark, str(tmp_path)).collect()


def test_csv_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "in.csv").write_text("a,b\n" + "1,2\n" * 1000)
    df = csv_files.read_csv_as_text(spark, str(tmp_path), line_breaks_in_fields=False)
    assert df.rdd.getNumPartitions() > 1 and collect_tuples(df) == [("1", "2")] * 1000


LAYOUT = DelimitedLayout({"area": "double", "rooms": "bigint", "note": "string"})

# Synthetic test data: valid and deliberately malformed lines, mapped to their expected results.
LINE_PARSE_CASES = {
    "1.5;2;ok": ("ok", 1.5, 2, "ok"),
    '"-1";"2";" a;""b"" "': ("ok", -1.0, 2, ' a;"b" '),
    ';"";': ("ok", None, None, None),
    "1;2;" + '"' + 'long""' * 20_000 + '"': ("ok", 1.0, 2, 'long"' * 20_000),
    **dict.fromkeys(["area;rooms;note", "", None], ("skipped", None, None, None)),
    **dict.fromkeys(
        [" ", "1;2", "1;2;a;", '1;2;a"b', '1;2;"a', '1;2;"a"b', '1;"2;a"', "x;2"],
        ("bad_shape", None, None, None),
    ),
    **dict.fromkeys(
        [
            "1,5;2;a",
            "1.;2;a",
            " 1;2;a",
            "+1;2;a",
            "1;2.0;a",
            "1;2\n;a",
            "1;٢;a",
            f"1;{10**15};a",
        ],
        ("bad_number", None, None, None),
    ),
}


def test_delimited_lines_are_validated_independently(table):
    parsed_df = LAYOUT.parse(
        table("line string", [(line,) for line in LINE_PARSE_CASES])
    )
    assert {row[0]: row[1:] for row in collect_tuples(parsed_df)} == LINE_PARSE_CASES


def test_delimited_files_can_be_read_directly(spark, tmp_path):
    (tmp_path / "export.txt").write_text("n|note\n1|a\nbad\n")
    parsed_df = DelimitedLayout({"n": "bigint", "note": "string"}, "|").read(
        spark, str(tmp_path)
    )
    assert_rows_equal(
        parsed_df.select("status", "n"),
        [("skipped", None), ("ok", 1), ("bad_shape", None)],
    )


SALES = [
    (-(2**62), " Male ", date(2017, 1, 1)),
    (7, "", date(2017, 2, 1)),
    (7, "männlich", date(2018, 1, 5)),
    (2**62, None, None),
    (None, "no key", date(2017, 12, 31)),
]


@pytest.fixture(scope="module")
def database_options(database_url, table):
    sales_df = table("k bigint, note string, day date", SALES)
    sales_df.write.jdbc(database_url, "sales")
    sales_df.limit(0).write.jdbc(database_url, "no_sales")
    return {"url": database_url}


def test_source_read_raises_on_missing_column(spark, source_dir, tmp_path):
    CUSTOMERS.read(spark, source_dir).drop("age").write.parquet(
        CUSTOMERS.path(tmp_path)
    )
    with pytest.raises(
        MissingColumnsError, match="mall_customers lacks the columns: age"
    ):
        CUSTOMERS.read(spark, str(tmp_path))


def test_read_returns_latest_committed_version(spark, numbers, tmp_path):
    versioned_table = SavedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.write(numbers([1]))
    versioned_table.write(numbers([2]))
    uncommitted_version = versioned_table.write(numbers([3]))
    Path(versioned_table.folder(uncommitted_version), "_manifest.json").unlink()
    assert_rows_equal(versioned_table.read(), [(2.0,)])


def test_versioned_table_is_rebuilt_only_when_inputs_change(spark, numbers, tmp_path):
    versioned_table = SavedTable(spark, str(tmp_path))
    assert_rows_equal(
        versioned_table.reuse_or_build(lambda: numbers([1]), {"input": "a"}), [(1.0,)]
    )
    assert_rows_equal(
        versioned_table.reuse_or_build(lambda: numbers([2]), {"input": "a"}), [(1.0,)]
    )
    assert_rows_equal(
        versioned_table.reuse_or_build(lambda: numbers([3]), {"input": "b"}), [(3.0,)]
    )


def test_partitions_can_be_read_individually(spark, table, tmp_path):
    rows = [("<low", 1), ("007", 2), (None, 3)]
    versioned_table = SavedTable(spark, str(tmp_path))
    version = versioned_table.write(
        table("band string, x int", rows), partition_by=["band"]
    )
    assert_rows_equal(versioned_table.read(), rows)
    assert_rows_equal(
        spark.read.parquet(f"{versioned_table.folder(version)}/band=007"), [(2,)]
    )


@pytest.mark.parametrize("large", [False, True])
def test_upsert_is_idempotent_per_load(spark, table, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    versioned_table = SavedTable(spark, str(tmp_path))
    upsert_table = UpsertTable(
        versioned_table, MergeRule(["k"], {"n": "sum(n)"}), loads_between_folds=2
    )
    loads = {"a": [1, 1, 2, None], "b": [2, 3], "c": [], "d": [None, 3]}
    for load_name in "abacd":
        upsert_table.upsert(
            load_name, table("k int, n bigint", [(key, 1) for key in loads[load_name]])
        )
    expected = [(1, 2), (2, 2), (3, 2), (None, 2)]
    assert upsert_table.merged_loads() == list("abcd")
    assert_rows_equal(SavedTable(spark, str(tmp_path)).read(), expected)
    upsert_table.compact()
    assert_rows_equal(
        spark.read.parquet(versioned_table.folder(versioned_table.latest())), expected
    )


def test_small_upserts_do_not_rewrite_large_base_version(spark, tmp_path):
    versioned_table = SavedTable(spark, str(tmp_path))
    upsert_table = UpsertTable(
        versioned_table, MergeRule(["id"], {}), loads_between_folds=2
    )
    upsert_table.upsert("history", spark.range(50_000))
    base_version = versioned_table.latest().name
    for day in range(3):
        upsert_table.upsert(f"day {day}", spark.range(49_999, 50_001 + day))
    assert versioned_table.latest().notes["on_top_of"] == [base_version]
    assert upsert_table.read().count() == 50_003
