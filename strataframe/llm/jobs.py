"""Jobs that run the corpus operators on a source directory's tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from strataframe import files
from strataframe.llm.boilerplate import remove_cross_site_lines
from strataframe.llm.embedding_duplicates import embedding_duplicates
from strataframe.llm.language import LanguageIdentifier
from strataframe.llm.mixing import mix_sources
from strataframe.llm.near_duplicates import find_near_duplicates
from strataframe.llm.packing import pack_sequences
from strataframe.llm.quality_classifier import QualityClassifier
from strataframe.llm.quality_rules import LikelihoodRatio, mark_trusted
from strataframe.llm.sharding import assign_shards, write_shards
from strataframe.llm.tokens import TextEncoder
from strataframe.llm.toxicity import ToxicityClassifier
from strataframe.llm.training import in_fold
from strataframe.sources.tables import SourceTable
from strataframe.workspace import create_scratch_dir

DOCUMENTS = SourceTable(
    "documents",
    {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
)

# Binary (0 or 1) labels for a subset of the documents.
LABELS = SourceTable("labels", {"doc_id": "long", "quality": "int", "toxic": "int"})

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 40

# Per-document overhead in a shard, excluding the text.
RECORD_BYTES = 16


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with a checksum."""
    segments = pack_sequences(DOCUMENTS.read(spark, source_dir), load_corpus_encoder())
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    documents = DOCUMENTS.read(spark, source_dir)
    held_out = in_fold("doc_id", 2, 4)
    classifier = ToxicityClassifier.fit(
        documents, LABELS.read(spark, source_dir).filter(~held_out)
    )
    scored = classifier.score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and mark one per group as kept."""
    grouped = find_near_duplicates(
        DOCUMENTS.read(spark, source_dir), shingle_words=3, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark long, non-repetitive documents as kept if their n-grams resemble high-quality ones."""
    documents = DOCUMENTS.read(spark, source_dir)
    labelled = mark_trusted(
        documents, LABELS.read(spark, source_dir).filter("quality = 1")
    )
    scored = LikelihoodRatio.fit(labelled, col("trusted")).judge(documents)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def embedding_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.98, and mark one per group as kept."""
    embeddings = spark.read.parquet(files.join_path(source_dir, "embeddings.parquet"))
    result = embedding_duplicates(embeddings, threshold=0.98)
    recall = lit(result.recall).alias("audited_recall")
    return result.rows.select("vec_id", "n_links", "component_id", "kept", recall)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict every document's language."""
    documents = DOCUMENTS.read(spark, source_dir)
    held_out = in_fold("doc_id", 0, 5)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def strip_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_cross_site_lines(DOCUMENTS.read(spark, source_dir), min_sites=5)
    return cleaned.select("doc_id", "text", "n_lines_removed")


def shard_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into 40 shards with equal row counts, and return a manifest.

    Files are written to `<output_dir>/shard_documents/shards`, which must not already exist. The
    manifest treats null text as empty.
    """
    shard_dir = files.join_path(
        output_dir or create_scratch_dir(spark), "shard_documents", "shards"
    )
    written = write_shards(
        assign_shards(DOCUMENTS.read(spark, source_dir), NUM_SHARDS), shard_dir
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    documents = DOCUMENTS.read(spark, source_dir)
    held_out = in_fold("doc_id", 0, 5)
    classifier = QualityClassifier.fit(
        documents, LABELS.read(spark, source_dir).filter(~held_out)
    )
    scored = classifier.score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2, 3."""
    mixed = mix_with_cyclic_weights(DOCUMENTS.read(spark, source_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_with_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Allocate the total word count to sources, cycling through weights 1, 2, 3 in name order."""
    return mix_sources(documents, col("rank") % 3 + 1, budget=1.0, most_copies=3)


def load_corpus_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TextEncoder(path, end_id=0, word_by_word=True)


JOBS = (
    pack_documents,
    toxicity_scores,
    near_duplicate_groups,
    quality_verdicts,
    embedding_duplicate_groups,
    document_languages,
    strip_boilerplate,
    shard_documents,
    quality_scores,
    source_mix,
)
