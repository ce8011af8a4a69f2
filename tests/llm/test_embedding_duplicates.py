"""Tests for NN-descent duplicate detection, checked against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from strataframe.llm.components import connected_components
from strataframe.llm.embedding_duplicates import embedding_duplicates
from tests.llm.made_up import COLLIDING_COLUMN_NAMES
from tests.llm.test_graphs import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(vectors, labels, threshold=0.98):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def run_duplicate_search(table, vectors, labels, **options):
    embeddings_df = table(
        SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result = embedding_duplicates(embeddings_df, **options)
    return sorted(result.rows.drop("embedding", "label").collect()), result.recall


def test_finds_isolated_pairs_chains_exact_duplicates_and_dense_clusters(
    table, monkeypatch
):
    monkeypatch.setattr("strataframe.llm.tiles.BLOCK_LOAD", 64)
    normal = np.random.default_rng(1).standard_normal
    base_vectors = normal((400, 32))
    angles = np.linspace(0, 2, 16)[:, None]
    chain = np.cos(angles) * base_vectors[0] + np.sin(angles) * base_vectors[1]
    tight_cluster = base_vectors[2] + 0.06 * normal((300, 32))
    loose_cluster = base_vectors[3] + 0.12 * normal((120, 32))
    near_duplicates = base_vectors[4:60] + 0.17 * normal((56, 32))
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            tight_cluster,
            loose_cluster,
            near_duplicates,
            base_vectors[:9],
            3 * base_vectors[60:70],
            tight_cluster[:20],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 20).astype(int)
    assert run_duplicate_search(table, vectors, labels) == (
        brute_force_duplicates(vectors, labels),
        1.0,
    )


def test_does_not_materialize_all_pairs_of_dense_cluster_without_core(
    table, monkeypatch
):
    normal = np.random.default_rng(4).standard_normal
    edge_counts = []

    def connected_components_spy(edges_df, keep):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, keep)

    monkeypatch.setattr(
        "strataframe.llm.embedding_duplicates.connected_components",
        connected_components_spy,
    )
    vectors = 1 + 0.135 * normal((900, 64))
    labels = np.zeros(930, int)
    vectors = np.vstack([vectors, vectors[:30]])
    actual, _ = run_duplicate_search(table, vectors, labels)
    assert actual == brute_force_duplicates(vectors, labels)
    assert edge_counts[-1] < 10_000 and sum(row.n_links for row in actual) > 400_000


def test_nn_descent_recovers_from_poor_initialization_and_estimates_recall(
    table, monkeypatch
):
    monkeypatch.setattr("strataframe.llm.vectors.LEAF_SIZE", 8)
    vectors = np.random.default_rng(2).standard_normal((1200, 3))
    labels = np.zeros(1200, int)
    actual, recall = run_duplicate_search(
        table, vectors, labels, trees=2, neighbours=4, most_attempts=1
    )
    degrees, exact_degrees = (
        np.array(rows)[:, 1]
        for rows in (actual, brute_force_duplicates(vectors, labels))
    )
    assert exact_degrees.mean() > 10 and (degrees <= exact_degrees).all()
    assert (
        recall == pytest.approx(degrees.sum() / exact_degrees.sum(), abs=0.01)
        and recall > 0.97
    )


def test_adds_trees_when_recall_is_below_target(table, monkeypatch):
    monkeypatch.setattr("strataframe.llm.vectors.LEAF_SIZE", 2)
    normal = np.random.default_rng(3).standard_normal
    base_vectors = normal((150, 64))
    vectors = np.vstack([base_vectors, base_vectors + 0.14 * normal((150, 64))])
    labels = np.zeros(300, int)
    actual, recall = run_duplicate_search(
        table, vectors, labels, trees=1, neighbours=1, target_recall=0.85
    )
    assert recall >= 0.85 and sum(row.n_links for row in actual) >= 0.85 * 290


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [(31, [1.0, 2.0], 1)] * 2 + [
        (None, [1e-200, 2e-200], 1),
        (30, [1e200, 2e200], 1),
    ]
    input_df = table(SCHEMA, unmatched_rows + duplicate_rows).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )
    result_rows = embedding_duplicates(input_df).rows.collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    actual = [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result_rows
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert {
        row[name] for row in result_rows for name in ("key", "_key", "node", "a.b")
    } == {"extra"}
    assert embedding_duplicates(input_df.limit(0)).rows.collect() == []
