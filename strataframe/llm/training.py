"""Size-bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, create_map, lit, octet_length

from strataframe.functions.columns import quoted_col
from strataframe.llm.frames import hash_uniform, sanitize_text
from strataframe.workspace import passing_snapshots


def in_fold(id_column: str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `num_folds` is `fold`. False for null ids."""
    return (
        crc32(quoted_col(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def balanced_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows, balanced across the values of the `label` column.

    A class smaller than its quota is included in full. Rows are sampled by a scaled hash of `key`,
    added as the `draw` column. The rows with the lowest `draw` values are also a balanced sample.
    """
    class_counts = dict(df.groupBy("label").count().collect())
    quota, remaining = max_rows, max_rows
    for i, count in enumerate(sorted(class_counts.values())):
        quota = remaining / (len(class_counts) - i)
        remaining -= min(count, quota)
    class_size = (
        create_map(*map(lit, chain(*class_counts.items())))[col("label")]
        if class_counts
        else 0
    )
    hashed = df.withColumn("draw", hash_uniform(0, col(key)) * class_size)
    return (
        hashed.filter(col("draw") < quota)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a balanced sample of documents labelled 0 or 1, with columns `text`, `label` and `draw`.

    Ids are sampled first and broadcast to avoid shuffling the corpus. Other labels are ignored.
    An id with both labels gets label 1, and an id with several texts gets the lexicographic maximum.
    """
    texts = documents.select(
        quoted_col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = (
        labels.select(
            quoted_col(id_column).alias("id"),
            quoted_col(label_column).try_cast("int").alias("label"),
        )
        .filter("label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
    )
    sampled_ids = broadcast(balanced_sample(valid_labels, "id", max_rows))
    grouped = texts.join(sampled_ids, "id").groupBy("id", "label", "draw")
    return grouped.agg(F.max("text").alias("text")).drop("id")


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect whole texts and their labels in ascending `draw` order, up to `max_bytes` of text.

    Empty texts and texts larger than one eighth of `max_bytes` are skipped.
    """
    text_bytes = octet_length("text")
    with passing_snapshots(sample.sparkSession) as materialize:
        eligible = materialize(sample.filter(text_bytes.between(1, max_bytes // 8)))
        sizes = sorted(eligible.select("draw", text_bytes).collect())
        cumulative_bytes = accumulate(row[1] for row in sizes)
        draws_over_budget = (
            row["draw"]
            for row, total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        )
        collected = eligible.filter(
            col("draw") < next(draws_over_budget, float("inf"))
        ).toArrow()
    sort_keys = [(name, "ascending") for name in ("draw", "label", "text")]
    return collected.sort_by(sort_keys).select(["text", "label"])
