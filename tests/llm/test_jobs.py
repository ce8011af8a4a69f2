"""Tests for the corpus jobs and pipeline, run against the source tables."""

import re
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from strataframe.llm import jobs, specifications
from strataframe.llm.frames import WORD_PATTERN
from strataframe.workspace import snapshot
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.test_quality_rules import METRIC_COLUMNS, measures


@pytest.fixture(scope="module")
def corpus_dir(source_dir):
    return str(Path(source_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def beside_documents(spark, corpus_dir):
    """Return a function that runs a per-document job and joins its output to documents and labels."""
    documents, labels = (
        pd.read_parquet(t.path(corpus_dir)) for t in (jobs.DOCUMENTS, jobs.LABELS)
    )

    def run_and_join(job):
        result = job(spark, corpus_dir).toPandas()
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return result.merge(documents).merge(labels, how="left")

    return run_and_join


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.near_duplicate_groups, specifications.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.strip_boilerplate, specifications.TEXTS_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["near_duplicate_groups", "strip_boilerplate"],
)
def test_jobs_match_reference_sql(spark, corpus_dir, job, sql):
    assert_tables_equal(job(spark, corpus_dir), run_sql(sql, corpus_dir))


@pytest.mark.parametrize(
    "job, truth, answer, fold, folds, accuracy",
    [
        (jobs.toxicity_scores, "toxic", "predicted", 2, 4, 0.94),
        (jobs.quality_scores, "quality", "predicted", 0, 5, 0.98),
        (jobs.document_languages, "lang", "lang_pred", 0, 5, 0.98),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_documents(
    beside_documents, job, truth, answer, fold, folds, accuracy
):
    result = beside_documents(job)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].dropna(subset=truth)
    assert (
        len(held_out) > 50 and (held_out[truth] == held_out[answer]).mean() >= accuracy
    )


def test_quality_verdicts_match_rules_and_labels(beside_documents):
    result = beside_documents(jobs.quality_verdicts)
    assert list(result[list(METRIC_COLUMNS)].itertuples(index=False)) == list(
        map(measures, result.text)
    )
    assert not (result.kept & result.base_failed).any()
    evaluated = result[~result.base_failed].dropna(subset="quality")
    assert (evaluated.kept == evaluated.quality).mean() >= 0.97


def test_shards_contain_every_document(beside_documents):
    result = beside_documents(jobs.shard_documents)
    assert list(result["size"]) == [len(text.encode()) + 16 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    assert sorted(result.slot * jobs.NUM_SHARDS + result.shard) == list(
        range(len(result))
    )


def test_source_mix_preserves_total_word_count(beside_documents):
    result = beside_documents(jobs.source_mix)
    assert list(result["size"]) == [
        len(re.findall(WORD_PATTERN, text)) for text in result.text
    ]
    source_stats = result.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(result["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_embedding_deduplication_keeps_rows_without_matches(spark, corpus_dir):
    result = jobs.embedding_duplicate_groups(spark, corpus_dir).toPandas()
    similar_pairs_sql = """FROM embeddings a JOIN embeddings b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.98"""
    assert len(result) == len(run_sql("FROM embeddings", corpus_dir))
    assert result.n_links.sum() == len(run_sql(similar_pairs_sql, corpus_dir))
    assert result.kept[result.n_links == 0].all()


def test_packing_preserves_tokens_with_near_minimal_sequence_count(spark, corpus_dir):
    pieces = (
        jobs.pack_documents(spark, corpus_dir)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", corpus_dir)["text"]
    token_ids, _ = jobs.load_corpus_encoder().encode(texts.combine_chunks())
    bounds = pairwise([0, *pieces.length.cumsum()])
    assert list(pieces.ids_crc32) == [
        zlib.crc32(token_ids[start:end]) for start, end in bounds
    ]
    assert (
        pieces.length.sum() == len(token_ids)
        and pieces.sequence_id.nunique() <= len(token_ids) // 2048 + 2
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, source_dir):
    stage_dfs = [jobs.DOCUMENTS.read(spark, source_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(snapshot(stage(spark, stage_dfs[-1], source_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, stripped, deduplicated, mixed, pieces = (
        df.toPandas() for df in stage_dfs
    )

    labels = pd.read_parquet(jobs.LABELS.path(source_dir))
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.97
    assert (
        set(raw.doc_id)
        > set(filtered.doc_id)
        >= set(stripped.doc_id)
        > set(deduplicated.doc_id)
    )
    assert (
        stripped.text.str.len().sum() == stripped.n_chars.sum() < filtered.n_chars.sum()
    )
    assert deduplicated.text.is_unique and not stripped.text.is_unique
    assert (
        set(mixed.doc_id) < set(deduplicated.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert Counter(pieces.doc_id[pieces.piece == 0]) == Counter(mixed.doc_id)

    pipeline_df = corpus_pipeline.run(spark, source_dir)
    assert_tables_equal(
        *(df.drop("sequence_id", "offset") for df in (pipeline_df, stage_dfs[-1]))
    )
