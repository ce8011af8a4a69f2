"""Tests for pivotal rounding invariants and per-source mixing targets."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from strataframe.llm.mixing import mix_sources, pivotal_round, explode_copies

SCHEMA = "doc_id long, text string, source string"


def verify_source_targets(rows):
    """Assert that each source's copy counts meet its target, and return the targets by source."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        source_size = sum(row.size for row in source_rows)
        assert {(row.target, row.source_size) for row in source_rows} == {
            (target, source_size)
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        rate = target / max(source_size, 1)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
    return {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }


def test_pivotal_round_preserves_total_and_expected_values():
    sizes = np.array([5, 1, 30, 8, 8, 2, 13])
    probabilities = np.array([0.3, 0.9, 0.5, 0, 1, 0.2, 0.7])
    uniform_draws = np.random.default_rng(0).random((8000, len(sizes)))
    masses = np.array(
        [
            pivotal_round(list(sizes), list(sizes * probabilities), draws)
            for draws in uniform_draws
        ]
    )
    assert masses.sum(axis=1) == pytest.approx(sizes @ probabilities)
    assert ((masses > 0) & (masses < sizes)).sum(axis=1).max() == 1
    assert masses.mean(axis=0) / sizes == pytest.approx(probabilities, abs=0.02)


def test_capped_targets_are_redistributed_and_met_with_small_fan_in(table, monkeypatch):
    monkeypatch.setattr("strataframe.llm.mixing.FAN_IN", 8)
    # In code point order, the source weights are 1, 2, 3, 1, 2. Each batch of 9 documents has 45 words.
    batch_counts = {"B": 60, "a": 1, "z": 11, "é": 14, None: 14}
    rows = [
        (i, "w " * (i % 9 + 1), source)
        for source, n in batch_counts.items()
        for i in range(9 * n)
    ]
    documents_df = table(SCHEMA, rows)
    weight = col("rank") % 3 + 1
    mixed_df = mix_sources(documents_df, weight)
    actual = mixed_df.collect()
    target_batches = {"B": 16, "a": 3, "z": 33, "é": 16, None: 32}
    assert verify_source_targets(actual) == pytest.approx(
        {source: 45 * n for source, n in target_batches.items()}
    )
    assert len(actual) == len(rows)
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)
    assert set(mix_sources(documents_df.repartition(5), weight).collect()) == set(
        actual
    )


def test_duplicate_rows_are_sampled_individually(table, monkeypatch):
    monkeypatch.setattr("strataframe.llm.mixing.FAN_IN", 32)
    rows = [(1, "two words", "hot")] * 500 + [(2, "not wanted", "cold")]
    weight = when(col("source") == "hot", 1)
    actual = mix_sources(table(SCHEMA, rows), weight, budget=0.3).collect()
    assert len(actual) == 501 and verify_source_targets(actual) == pytest.approx(
        {"hot": 300.6, "cold": 0}
    )


def test_handles_edge_case_rows(odd_corpus, odd_result):
    mixed_df = mix_sources(odd_corpus, lit(1))
    rows = odd_result(mixed_df, "size", "source_size", "target", "copies")
    assert [(rows[doc_id].size, rows[doc_id].copies) for doc_id in range(3)] == [
        (0, 0)
    ] * 3
    assert verify_source_targets(mixed_df.collect())[None] == 6
    assert mix_sources(odd_corpus.limit(0), lit(1)).collect() == []
