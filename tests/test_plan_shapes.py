"""Test that query plans scale: filter pushdown, column pruning, few shuffles, no repeated scans."""

import re
import uuid

import pytest

from strataframe.cli import discover_jobs
from strataframe.operators.profile import describe
from strataframe.plans.extracts import GEOLOCATED_SALES, HOUSE_SALES
from strataframe.sources.tables import PROPERTIES, SALES
from tests.comparing import assert_rows_equal

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_filter_pushdown_and_column_pruning(spark, source_dir, plan_of):
    plan = plan_of(HOUSE_SALES.build(spark, source_dir))
    assert "EqualTo(propertylandusetypeid,261)" in plan
    assert "GreaterThanOrEqual(transactiondate,2017-01-01)" in plan
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        10,
        2,
    ]


def test_filters_on_double_columns_are_pushed_down(spark, source_dir, plan_of):
    def get_pushed_filters(df):
        return " ".join(re.findall("PushedFilters: (.*)", plan_of(df)))

    assert "IsNotNull(latitude)" in get_pushed_filters(
        GEOLOCATED_SALES.build(spark, source_dir)
    )
    with_garage_df = PROPERTIES.read(spark, source_dir, "garagetotalsqft > 0")
    assert "GreaterThan(garagetotalsqft,0.0)" in get_pushed_filters(with_garage_df)


def test_pushed_down_filters_exclude_nan(spark, table, tmp_path):
    rows = [(1, log_error, None, None) for log_error in (float("nan"), None, 0.5)]
    table(", ".join(map(" ".join, SALES.types.items())), rows).write.parquet(
        SALES.path(tmp_path)
    )
    for condition in ("logerror is not null", "logerror > 0"):
        assert_rows_equal(SALES.read(spark, str(tmp_path), condition), rows[2:])


def test_correlations_do_not_explode_rows(spark, source_dir, plan_of):
    assert "Generate" not in plan_of(JOBS["pearson_matrix"](spark, source_dir))


@pytest.mark.parametrize(
    "name", ["split_stratified", "zip_outlier_rows", "standard_scale", "cluster_points"]
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, source_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, source_dir))
    assert not re.search(r"\bExchange|Python|InArrow|InPandas", plan)


def test_level_pairs_use_equi_join(spark, source_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(JOBS["welch_t_tests"](spark, source_dir))
    )


def test_spark_job_count_is_independent_of_column_count(spark):
    def count_spark_jobs(num_columns):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counting jobs")
        wide_df = spark.range(100).selectExpr(
            *[f"id + {i} as c{i}" for i in range(num_columns)]
        )
        describe(wide_df).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(20) == count_spark_jobs(2)
