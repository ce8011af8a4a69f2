"""Jobs that exchange tables with external systems. Each export overwrites the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from strataframe.plans import housing
from strataframe.plans.outputs import JobOutputs
from strataframe.sources import csv_files
from strataframe.sources.tables import PROPERTIES, SALES
from strataframe.workspace import spread


def csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all `properties` as CSV with the row key first, and read the export back."""
    outputs = JobOutputs.of(spark, "csv_round_trip", output_dir)
    properties = PROPERTIES.read(spark, source_dir)
    with outputs.export("properties") as export_dir:
        csv_files.write_csv(spread(properties), export_dir)
    return csv_files.read_csv(spark, outputs.path("properties"), properties.schema)


def import_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV files without a schema and report the inferred type of each column.

    Saves the `typed` table.
    """
    outputs = JobOutputs.of(spark, "import_csv", output_dir)
    raw_df = csv_files.read_csv_as_text(spark, csv_path)
    column_types_df = outputs.save("kinds", csv_files.infer_column_types(raw_df))
    outputs.save("typed", csv_files.cast_to_inferred_types(raw_df, column_types_df))
    return column_types_df.drop("dtype")


def write_by_error_band(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all `sales` partitioned by error bin and return summary statistics per partition."""
    outputs = JobOutputs.of(spark, "write_by_error_band", output_dir)
    sales = housing.with_error_bin(SALES.read(spark, source_dir))
    with outputs.export("sales") as export_dir:
        sales.write.parquet(export_dir, partitionBy="logerror_bin")
    exported_df = spark.read.schema(sales.schema).parquet(outputs.path("sales"))
    return exported_df.groupBy("logerror_bin").agg(
        count("*").alias("n"),
        count_distinct("parcelid").alias("parcels"),
        F.min("logerror").alias("min_logerror"),
        F.max("logerror").alias("max_logerror"),
    )


JOBS = (csv_round_trip, import_csv, write_by_error_band)
