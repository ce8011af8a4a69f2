"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed to Parquet and read
back, so losing an executor recomputes at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from strataframe.llm.boilerplate import remove_cross_site_lines
from strataframe.llm.frames import WORD_PATTERN
from strataframe.llm.jobs import (
    DOCUMENTS,
    LABELS,
    load_corpus_encoder,
    mix_with_cyclic_weights,
)
from strataframe.llm.mixing import explode_copies
from strataframe.llm.near_duplicates import find_near_duplicates
from strataframe.llm.packing import pack_sequences
from strataframe.llm.quality_classifier import QualityClassifier
from strataframe.llm.training import in_fold
from strataframe.workspace import passing_snapshots, scratch_scope, snapshot


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    train_labels = LABELS.read(spark, sf_dir).filter(~in_fold("doc_id", 0, 5))
    scored_df = QualityClassifier.fit(docs, train_labels).score(docs)
    return DOCUMENTS.conform(scored_df.filter("predicted = 1"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove cross-site boilerplate lines and drop documents left with no words as a result.

    Each line is retained in the first document containing it, so one copy of syndicated text remains.
    """
    cleaned_df = remove_cross_site_lines(docs, min_sites=5, keep_first=True)
    is_unchanged = col("n_lines_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return DOCUMENTS.conform(filtered_df.withColumn("n_chars", n_chars))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping the lowest ID per cluster."""
    return DOCUMENTS.conform(
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("kept")
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, producing zero to three copies of each."""
    return DOCUMENTS.conform(explode_copies(mix_with_cyclic_weights(docs)))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token IDs."""
    return pack_sequences(docs, load_corpus_encoder())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *upstream_stages, final_stage = [stage for _, stage in STAGES]
    with passing_snapshots(spark) as materialize:
        for stage in upstream_stages:
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        return snapshot(final_stage(spark, docs, sf_dir))
