from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from strataframe.operators import joins
from tests.comparing import assert_rows_equal, collect_tuples


@pytest.fixture
def skewed(table):
    """Return left and right DataFrames with skewed join keys.

    Key 1 is hot on the left, key 2 on the right, and key 3 and null on both sides.
    Key 4 has no match on the right.
    """
    left_rows = [(1, 0)] * 150 + [(4, i) for i in range(90)] + [(2, 1), (5, 1), (6, 1)]
    right_rows = [(2, i) for i in range(150)] + [(1, 1), (1, 1), (5, 2), (7, 1)]
    shared_rows = [(key, i) for key in (3, None) for i in range(45)]
    return table("k int, a int", left_rows + shared_rows), table(
        "k bigint, b int", right_rows + shared_rows
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, how, match_nulls):
    left, right = skewed
    condition = left.k.eqNullSafe(right.k) if match_nulls else left.k == right.k
    expected = left.join(right, condition, how).select(left.k, "a", "b")
    salted = joins.salted_join(left, right, ["k"], how, match_nulls=match_nulls)
    assert salted.columns == ["k", "a", "b"]
    assert_rows_equal(salted, collect_tuples(expected))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, setting, hot_side
):
    setting("spark.sql.shuffle.partitions", "16")
    fact_df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id) as k", "id as fact")
    dim_df = spark.range(6000).selectExpr("id as k")
    sides = (fact_df, dim_df) if hot_side == "left" else (dim_df, fact_df)
    partition_ids = joins.salted_join(*sides, ["k"]).select(
        spark_partition_id().alias("task")
    )
    assert (
        max(row["count"] for row in partition_ids.groupBy("task").count().collect())
        < 6000 / 6
    )


def test_lookup_join_returns_null_for_null_and_unmatched_keys(table):
    homes = table("id int, `type id` int", [(1, 1), (2, 9), (3, None)])
    lookup = table("`type id` int, name string", [(1, "house"), (None, "never")])
    joined = joins.join_lookup(homes, lookup, ["type id"])
    assert_rows_equal(joined, [(1, 1, "house"), (2, 9, None), (3, None, None)])


def test_full_outer_join_keeps_keys_from_both_sides(table):
    left = table("k int, a int", [(1, 1), (2, 2)])
    right = table("k int, b int", [(2, 3), (3, 4)])
    joined = joins.full_outer_join(left, right, ["k"])
    assert_rows_equal(joined, [(1, 1, None), (2, 2, 3), (3, None, 4)])


def test_build_level_pairs_returns_each_pair_once_per_group(table):
    sizes = {"a": 30, "b": 1, None: 3}
    levels = table(
        "family string, level int", [(f, i) for f in sizes for i in range(sizes[f])]
    )
    expected = [(f, *pair) for f in sizes for pair in combinations(range(sizes[f]), 2)]
    assert_rows_equal(joins.build_level_pairs(levels, ["family"]), expected)


def test_large_number_of_hot_keys_are_all_salted(spark, as_if_large, setting):
    setting("spark.sql.shuffle.partitions", "400")
    left = spark.range(1500 * 50).selectExpr("id % 1500 as k")
    assert_rows_equal(
        joins._find_hot_keys(left, left.limit(0), ["k"]),
        [(k, 2, 1) for k in range(1500)],
    )
