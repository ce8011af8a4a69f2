"""Streaming jobs for property records, customers and listing lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from strataframe.operators.clustering.kmeans import fit_kmeans
from strataframe.operators.clustering.model import SegmentModel
from strataframe.operators.profile import running_profile
from strataframe.plans import customer_clusters, customers, listings
from strataframe.sources.delimited import OK
from strataframe.sources.tables import CUSTOMERS, LISTING_LINES, PROPERTIES
from strataframe.streaming.runner import BATCH_LIMIT_OPTIONS, StreamRun

KEPT, INCOMPLETE = "kept", "incomplete"


def stream_column_profile(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Update the `profile` table with missing value counts and moments for each property column.

    The streaming state holds one row per column.
    """
    run = StreamRun.of(
        spark, "stream_column_profile", source_dir, output_dir, batch_limit
    )
    return run.replace(
        running_profile(run.arriving(PROPERTIES)), "profile", lambda df: df
    )


def stream_segment_assignment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Assign each incoming customer to a segment and append the result to `assignments`.

    The `model` is fitted once, on the customers available at the first run, and is never refitted.
    """
    run = StreamRun.of(
        spark, "stream_segment_assignment", source_dir, output_dir, batch_limit
    )

    def fit_model() -> DataFrame:
        training_df = CUSTOMERS.read(spark, source_dir)
        scaler = customer_clusters.fit_scaler(training_df)
        return fit_kmeans(training_df, scaler, customer_clusters.NUM_CLUSTERS).to_table(
            spark
        )

    model = SegmentModel.from_table(
        run.outputs.table("model").reuse_or_build(fit_model)
    )
    customer_stream = run.arriving(CUSTOMERS).select(
        customers.KEY, *customers.NUMERIC_COLUMNS
    )
    return run.append(model.assign(customer_stream), "assignments")


def stream_delimited_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_limit: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Parse incoming lines, append them to `listings`, and count them by outcome and target class.

    The table is partitioned by outcome: `kept` holds the complete, typed rows, and the other
    partitions hold rejected lines with their raw text. Valid and rejected rows share one table, so
    they are committed atomically.
    """
    run = StreamRun.of(
        spark, "stream_delimited_ingest", source_dir, output_dir, batch_limit
    )
    is_complete = expr(
        " and ".join(f"{name} is not null" for name in listings.LAYOUT.types)
    )
    status = col("status")
    outcome = when(status != OK, status).when(is_complete, KEPT).otherwise(INCOMPLETE)
    is_valid = col("outcome") == KEPT
    parsed_df = (
        listings.LAYOUT.parse(run.arriving(LISTING_LINES))
        .withColumn("outcome", outcome)
        .withColumn("line", when(~is_valid, col("line")))
        .drop("status")
    )
    listings_df = run.append(parsed_df, "listings", partition_by=["outcome"])
    return listings_df.groupBy(
        "outcome", when(is_valid, col("target")).alias("target")
    ).agg(
        count("*").alias("n"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


JOBS = (stream_column_profile, stream_segment_assignment, stream_delimited_ingest)
