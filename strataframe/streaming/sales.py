"""Streaming jobs over the sales table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from strataframe.operators.filters import filter_not_missing
from strataframe.operators.grouped import moments
from strataframe.operators.joins import salted_join, with_group_stats
from strataframe.operators.outliers import Fences, compute_fences, filter_outlier_rows
from strataframe.operators.significance import t_test_against_overall_mean
from strataframe.plans import housing
from strataframe.plans.housing import TARGET
from strataframe.sources.merge_rule import MergeRule
from strataframe.sources.merged import UpsertTable
from strataframe.sources.tables import PROPERTIES, SALES
from strataframe.streaming.runner import BATCH_LIMIT_OPTIONS, StreamRun
from strataframe.workspace import materialize_stats

SALE_KEYS = ("parcelid", TARGET)


def _join_properties(
    sales_df: DataFrame, properties_df: DataFrame, run: StreamRun
) -> DataFrame:
    """Join the sales stream to properties, salting parcel IDs that are skewed in the new files."""
    return salted_join(
        sales_df, properties_df, ["parcelid"], left_like=run.pending(SALES)
    )


def stream_enrich_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Append 2017 sales of single-family houses, with property attributes, to `enriched`."""
    run = StreamRun.of(
        spark, "stream_enrich_sales", source_dir, output_dir, batch_limit
    )
    attribute_cols = [*housing.HOUSE_ATTRIBUTES, "heatingorsystemdesc"]
    houses_df = PROPERTIES.read(spark, source_dir).filter(housing.IS_SINGLE_FAMILY)
    houses_df = housing.with_descriptions(
        houses_df, source_dir, ["heatingorsystemdesc"]
    )
    sales_df = housing.filter_to_study_year(run.arriving(SALES)).drop("loaddate")
    enriched_df = _join_properties(
        sales_df, houses_df.select("id", "parcelid", *attribute_cols), run
    )
    return run.append(
        enriched_df.select("id", *sales_df.columns, *attribute_cols), "enriched"
    )


def stream_latest_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Upsert each distinct sale's latest transaction date and record count into `latest_sales`.

    The target table is the only state, so executors hold no state that grows with sales volume.
    """
    run = StreamRun.of(
        spark, "stream_latest_sales", source_dir, output_dir, batch_limit
    )
    records_df = run.arriving(SALES).selectExpr(
        *SALE_KEYS, "transactiondate", "1L as records"
    )
    agg_exprs = {"transactiondate": "max(transactiondate)", "records": "sum(records)"}
    table = UpsertTable(
        run.outputs.table("latest_sales"), MergeRule(SALE_KEYS, agg_exprs)
    )
    return run.upsert(records_df, table)


def stream_subgroup_tests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Refresh `tests` with a t-test of each ZIP code's mean error against the overall mean.

    The streaming state holds only a few statistical moments per ZIP code.
    """
    run = StreamRun.of(
        spark, "stream_subgroup_tests", source_dir, output_dir, batch_limit
    )
    sales_df = filter_not_missing(run.arriving(SALES), [TARGET]).select(*SALE_KEYS)
    parcel_zips_df = housing.read_properties(
        spark, source_dir, ["parcelid", "regionidzip"]
    )
    moments_df = moments(
        _join_properties(sales_df, parcel_zips_df, run), TARGET, ["regionidzip"]
    )
    return run.replace(moments_df, "tests", _run_zip_t_tests)


def _run_zip_t_tests(totals: DataFrame) -> DataFrame:
    totals = materialize_stats(totals)
    overall_mean_df = totals.selectExpr("sum(mean * n) / sum(n) as overall_mean")
    zip_stats_df = filter_not_missing(totals, ["regionidzip"])
    return t_test_against_overall_mean(
        with_group_stats(zip_stats_df, overall_mean_df, by=())
    )


def stream_outlier_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Append sales whose error falls outside the outlier fences to `flagged`.

    The `fences` table is fitted on the sales available at the first run and is never refitted.
    """
    run = StreamRun.of(
        spark, "stream_outlier_scores", source_dir, output_dir, batch_limit
    )
    fences_df = run.outputs.table("fences").reuse_or_build(
        lambda: compute_fences(SALES.read(spark, source_dir), [TARGET])
    )
    sales_df = run.arriving(SALES)
    outlier_score = col("logerror_outlier")
    flagged_df = filter_outlier_rows(
        Fences.from_table(fences_df, [TARGET]).score(sales_df, signed=True)
    ).select(
        *sales_df.columns,
        when(outlier_score < 0, "low").otherwise("high").alias("side"),
        F.abs(outlier_score).alias("logerror_outlier"),
    )
    return run.append(flagged_df, "flagged")


JOBS = (
    stream_enrich_sales,
    stream_latest_sales,
    stream_subgroup_tests,
    stream_outlier_scores,
)
