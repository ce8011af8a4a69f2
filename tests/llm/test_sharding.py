"""Tests for the Feistel permutation, shard assignment and shard output files."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from strataframe.llm.sharding import FeistelPermutation, assign_shards, write_shards


def places(assigned_df):
    return sorted(assigned_df.select("shard", "slot", "doc_id", "text").collect())


def assert_balanced_shards(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    rows = np.array(
        permuted_df.withColumn("back", permutation.backward(col("to"))).collect()
    )
    assert sorted(rows[:, 1]) == list(range(size)) == rows[:, 2].tolist()
    assert size < 1000 or abs(np.corrcoef(rows.T)[0, 1]) < 0.1


def test_permutation_supports_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(0, 10**12, 10**10).withColumn(
        "to", permutation.forward(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.backward(col("to"))).collect()
    assert len(rows) == 100 and all(
        r.back == r.id and 0 <= r.to < permutation.size for r in rows
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(corpus):
    documents_df = corpus([f"text {i % 90}" for i in range(503)])
    assigned_df = assign_shards(documents_df, 7)
    assert_balanced_shards(places(assigned_df), 7)
    assert places(assigned_df) == places(
        assign_shards(documents_df.repartition(5, "text"), 7)
    )
    assert places(assigned_df) != places(assign_shards(documents_df, 7, seed=1))
    assert not re.search(
        "Python|Arrow", assigned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_splitting_hot_key_does_not_change_shard_assignment(corpus, monkeypatch):
    documents_df = corpus([f"text {i % 3}" for i in range(900)])
    documents_df = documents_df.withColumn(
        "doc_id", when(col("doc_id") >= 400, col("doc_id"))
    )
    expected = places(assign_shards(documents_df, 4))
    monkeypatch.setattr("strataframe.llm.sharding.HOT_BUCKET_ROWS", 50)
    assert places(assign_shards(documents_df, 4)) == expected


def test_shard_files_contain_every_document_in_slot_order(
    corpus, tmp_path, as_if_large
):
    assigned_df = assign_shards(corpus([None, "", *(f"é {i}" for i in range(200))]), 3)
    assert places(write_shards(assigned_df, str(tmp_path / "out"))) == places(
        assigned_df
    )
    for shard in range(3):
        paths = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(68 if shard == 0 else 67))


@pytest.mark.parametrize("hot_rows", [100, -100])
def test_handles_edge_case_rows(odd_corpus, odd_result, monkeypatch, hot_rows):
    monkeypatch.setattr("strataframe.llm.sharding.HOT_BUCKET_ROWS", hot_rows)
    assigned_df = assign_shards(odd_corpus, 40)
    odd_result(assigned_df, "row_number", "shard", "slot")
    assert_balanced_shards(places(assigned_df), 40)
    assert assign_shards(odd_corpus.limit(0), 40).collect() == []
