import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc

from strataframe.operators.quantiles import column_quantiles, quantiles, values_at_ranks
from strataframe.operators.ranking import running_totals, with_rank
from tests.comparing import assert_rows_equal

QUANTILE_PROBABILITIES = {
    "p0": 0,
    "p1": 0.01,
    "p25": 0.25,
    "p50": 0.5,
    "p99.9": 0.999,
    "p100": 1,
}


def make_edge_case_groups():
    rng = np.random.default_rng(0)
    return {
        "heavy tails": rng.standard_cauchy(900),
        "far from zero": 1e9 + rng.random(900),
        "nested clumps": np.r_[
            1 + rng.random(500) * 1e-9, 1 + rng.random(60) * 1e-3, 1e30
        ],
        "mostly one value": np.r_[np.full(600, 5.0), 5 + rng.normal(size=300) / 1000],
        "about zero": np.array([-5e-324, -0.0, 0.0, 5e-324, 1e-300, -1e-300]),
        "two values": np.array([1.0, 2.0]),
        None: np.array([7.0]),
    }


def assert_matches_numpy(table, groups):
    df = table(
        "g string, value double", [(g, float(v)) for g in groups for v in groups[g]]
    )
    actual = {
        row.g: row for row in quantiles(df, ["g"], QUANTILE_PROBABILITIES).collect()
    }
    assert actual.keys() == groups.keys()
    for name, sample in groups.items():
        row, tolerance = actual[name], 1e-15 * np.abs(sample).max()
        expected = np.quantile(sample, list(QUANTILE_PROBABILITIES.values()))
        assert [row[column] for column in QUANTILE_PROBABILITIES] == pytest.approx(
            expected, rel=1e-12, abs=1e-9
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(sample),
            min(sample),
            max(sample),
        )
        assert row.mean == pytest.approx(np.mean(sample), rel=1e-9, abs=tolerance)
        if len(sample) > 1:
            assert row.std == pytest.approx(
                np.std(sample, ddof=1), rel=1e-6, abs=max(tolerance, 1e-99)
            )


def test_quantiles_match_numpy(table):
    assert_matches_numpy(table, make_edge_case_groups())


def test_quantiles_match_numpy_with_bucket_refinement(table, as_if_large):
    assert_matches_numpy(table, make_edge_case_groups())


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(st.floats(-1e5, 1e5), min_size=1), min_size=10))
def test_quantiles_match_numpy_for_arbitrary_groups(table, samples):
    assert_matches_numpy(table, {str(i): sample for i, sample in enumerate(samples)})


def test_quantiles_ignore_nulls_and_nans(numbers):
    result_df = column_quantiles(numbers([4, None, 1, float("nan"), 3, 2]), ["x"])
    assert_rows_equal(result_df, [("x", 4, 1.75, 2.5, 3.25)])


def test_values_at_ranks_preserves_bigint_precision(spark, as_if_large):
    df = spark.range(2**62, 2**62 + 300).toDF("value")
    result_df = values_at_ranks(df, [], {"third": "2", "last": "n - 1", "beyond": "n"})
    assert_rows_equal(
        result_df.select("third", "last", "beyond"), [(2**62 + 2, 2**62 + 299, None)]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr("id * 7919 % 200000 as x")
    row = column_quantiles(df, ["x"], exact=False).first()
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        [50_000, 100_000, 150_000], abs=200
    )


def test_rejects_out_of_range_probabilities(numbers):
    with pytest.raises(ValueError, match="0 to 1"):
        column_quantiles(numbers([1]), ["x"], {"p": 25})


def test_running_totals_and_ranks_continue_across_partitions(table, as_if_large):
    sizes = {"large": 400, "small": 3, None: 50}
    df = table("g string, i int", [(g, i) for g in sizes for i in range(sizes[g])])
    totals_df = running_totals(df, ["g"], [asc("i")], ["i"])
    assert_rows_equal(
        totals_df.select("g", "i", "i_before", "i_total"),
        [
            (g, i, sum(range(i)), sum(range(sizes[g])))
            for g in sizes
            for i in range(sizes[g])
        ],
    )
    ranked_df = with_rank(df, ["g"], [desc("i")], "rank")
    assert_rows_equal(
        ranked_df, [(g, i, sizes[g] - i) for g in sizes for i in range(sizes[g])]
    )
