from collections import Counter

import pandas as pd
import pytest

from strataframe.operators import splits
from strataframe.operators.encoding import OneHotEncoder
from strataframe.operators.scaling import Scaler, min_max_within_groups
from tests.comparing import assert_rows_equal, collect_tuples
from tests.laws import assert_split_sizes


def test_one_hot_matches_pandas(table):
    levels = ["b", "a", None, "c.d", ""]
    df = table("id int, kind string", enumerate(levels))
    encoded = OneHotEncoder.fit(df).transform(df).toPandas().drop(columns="id")
    expected = pd.get_dummies(
        pd.DataFrame({"kind": levels}), drop_first=True, dtype="int32"
    )
    pd.testing.assert_frame_equal(encoded, expected)


def test_one_hot_resolves_case_insensitive_column_name_collisions(
    spark, table, tmp_path
):
    df = table("id int, g string", enumerate(["Female", "MALE", "Male"]))
    encoder = OneHotEncoder.fit(df, ["g"])
    assert encoder.names_by_field == {"g_MALE": "g_MALE", "g_Male_2": "g_Male"}
    encoder.transform(df).write.parquet(str(tmp_path / "wide"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "wide")), [(0, 0, 0), (1, 1, 0), (2, 0, 1)]
    )
    assert_rows_equal(
        encoder.spell(df, ["id"]),
        [(0, "g", "00", None), (1, "g", "10", "g_MALE"), (2, "g", "01", "g_Male")],
    )


def test_one_hot_sorts_levels_numerically_and_encodes_unseen_as_zeros(numbers):
    encoder = OneHotEncoder.fit(
        numbers([10, -1, 2, 0, -0.0, float("nan")]), ["x"], prefixed=False
    )
    encoded = encoder.transform(numbers([-0.0, 10, 77]))
    assert encoded.columns == ["0.0", "2.0", "10.0"]
    assert collect_tuples(encoded) == [(1, 0, 0), (0, 0, 1), (0, 0, 0)]


def test_indicator_columns_are_split_into_blocks_with_row_key(
    table, monkeypatch, as_if_large
):
    monkeypatch.setattr("strataframe.operators.encoding.BLOCK_COLUMNS", 2)
    df = table(
        "id int, g string, x int", [(i, level, 9) for i, level in enumerate("abcd")]
    )
    encoder = OneHotEncoder.fit(df, ["g"])
    blocks = encoder.blocks("wide", encoder.placed(df), ["id"])
    assert list(blocks) == ["wide", "wide_2"]
    assert_rows_equal(
        blocks["wide"], [(0, 9, 0, 0), (1, 9, 1, 0), (2, 9, 0, 1), (3, 9, 0, 0)]
    )
    assert_rows_equal(blocks["wide_2"], [(0, 0), (1, 0), (2, 0), (3, 1)])


def test_min_max_uses_fitted_range_without_clipping(numbers):
    scaler = Scaler.fit_min_max(numbers([10, 20, 30, float("nan")]), ["x"])
    assert collect_tuples(scaler.transform(numbers([40, 0, None]))) == [
        (1.5,),
        (-0.5,),
        (None,),
    ]


def test_standard_scaling_uses_population_stddev(numbers):
    df = numbers([1, 2, 3])
    scaled = Scaler.fit_standard(df, ["x"]).transform(df, suffix="_z")
    assert_rows_equal(scaled, [(1.0, -(1.5**0.5)), (2.0, 0.0), (3.0, 1.5**0.5)])


@pytest.mark.parametrize("fit", [Scaler.fit_min_max, Scaler.fit_standard])
def test_scaler_returns_zero_for_constant_and_null_when_fitted_on_nulls(numbers, fit):
    constant_df = numbers([0.1] * 7)
    assert set(collect_tuples(fit(constant_df, ["x"]).transform(constant_df))) == {
        (0.0,)
    }
    assert set(collect_tuples(fit(numbers([None]), ["x"]).transform(constant_df))) == {
        (None,)
    }


def test_min_max_within_groups(table):
    df = table("g int, x int", [(1, 2), (1, 4), (1, 10), (None, 5)])
    scaled = min_max_within_groups(df, ["x"], ["g"])
    assert_rows_equal(scaled, [(1, 0.0), (1, 0.25), (1, 1.0), (None, 0.0)])


def test_stratified_split_has_exact_sizes_per_class(spark):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 1600, int(sqrt(id)), null) as class"
    )
    split_df = splits.split_exact(df, ["id"], ["class"]).toPandas()
    assert sorted(split_df.id) == list(range(4000))
    for _, class_df in split_df.groupby("class", dropna=False):
        assert_split_sizes(class_df.split)


def test_split_sizes_round_up_without_floating_point_error(spark):
    split_df = splits.split_exact(
        spark.range(100), ["id"], test_share=0.07, validate_share=0
    )
    assert Counter(row.split for row in split_df.collect()) == {"test": 7, "train": 93}


def test_split_depends_on_seed_but_not_on_partitioning_or_size_limits(spark, request):
    df = spark.range(3000)
    baseline = splits.split_exact(df, ["id"]).toPandas()
    assert baseline.groupby("split").id.mean().tolist() == pytest.approx(
        [1500] * 3, rel=0.1
    )
    assert not baseline.equals(splits.split_exact(df, ["id"], seed=1).toPandas())
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        splits.split_exact(df.repartition(7), ["id"]), baseline.itertuples(index=False)
    )


def test_hash_split_preserves_assignments_when_table_grows(spark):
    large_df = splits.split_by_hash(spark.range(40_000), ["id"])
    assert_rows_equal(
        splits.split_by_hash(spark.range(500), ["id"]),
        collect_tuples(large_df.where("id < 500")),
    )
    fractions = large_df.toPandas().split.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx(
        {"train": 0.6, "validate": 0.2, "test": 0.2}, abs=0.01
    )


def test_separates_splits_into_features_and_target(table):
    df = table(
        "id int, x int, y int, split string", [(1, 2, 3, "train"), (4, 5, 6, "test")]
    )
    features, target = splits.split_features_and_target(
        splits.separate_splits(df)["test"], ["id"], "y"
    )
    assert (collect_tuples(features), collect_tuples(target)) == ([(4, 5)], [(4, 6)])
