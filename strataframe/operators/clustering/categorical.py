"""K-means clustering of categorical columns using one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from strataframe.functions.columns import quote_identifiers
from strataframe.operators.clustering.kmeans import KMeansSettings, fit_kmeans
from strataframe.operators.encoding import OneHotEncoder
from strataframe.operators.joins import with_group_stats
from strataframe.operators.scaling import Scaler
from strataframe.workspace import snapshot


def cluster_categories(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Add a `cluster` column. Missing values are treated as the column's first category.

    Only distinct category combinations are encoded and clustered, weighted by row count, which
    avoids materializing the wide one-hot encoding for every row.
    """
    quoted_cols = quote_identifiers(columns)
    combinations_df = snapshot(df.groupBy(*quoted_cols).agg(count("*").alias("_rows")))
    encoder = OneHotEncoder.fit(combinations_df, columns)
    if not encoder.names_by_field:
        return df.withColumn("cluster", lit(0))
    encoded_df = encoder.transform(
        combinations_df.withColumn("_levels", struct(*quoted_cols))
    )
    scaler = Scaler.identity(list(encoder.names_by_field))
    model = fit_kmeans(encoded_df, scaler, k, settings, weight="_rows")
    return with_group_stats(
        df, model.assign(encoded_df).select("_levels.*", "cluster"), columns
    )
