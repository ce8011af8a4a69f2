"""Tests for set sketch properties, and for near-duplicate groups against a brute-force reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataframe.llm import near_duplicates as module
from strataframe.llm import set_sketch
from strataframe.llm.near_duplicates import find_near_duplicates
from strataframe.llm.shingles import compute_shingle_sets
from tests.llm.made_up import replace_random_words, prose
from tests.llm.test_graphs import reference_connected_components


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def assert_matches_brute_force(corpus, texts, size, threshold):
    sets = [shingles(text, size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    component_ids = reference_connected_components(range(len(sets)), edges)
    actual = (
        find_near_duplicates(corpus(texts), size, threshold)
        .drop("text", "source")
        .collect()
    )
    assert sorted(actual) == [
        (i, len(sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    return component_ids


def build_sketch(elements):
    return set_sketch.sketch(elements, np.array([0, len(elements)]))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\xa0", max_size=30), min_size=1), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashes, offsets = compute_shingle_sets(pa.array(texts), size)
    hashed_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    reference_sets = [shingles(text, size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


@pytest.mark.parametrize("size", [1, 2, 40, 5000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = np.random.default_rng(size).integers(1 << 63, size=size, dtype=np.uint64)
    partial_sketches = build_sketch(elements[: size // 2]), build_sketch(
        elements[size // 3 :][::-1]
    )
    assert (set_sketch.merge(*partial_sketches) == build_sketch(elements)).all()


@pytest.mark.parametrize(
    "shared, own, other", [(90, 5, 5), (85, 15, 0), (17, 1, 2), (40, 30, 30)]
)
def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    shared, own, other
):
    union = np.random.default_rng(0).integers(
        1 << 63, size=(300, shared + own + other), dtype="u8"
    )
    sides = union[:, : shared + own], union[:, own:]
    sketches = [
        set_sketch.sketch(side.ravel(), np.arange(301) * side.shape[1])
        for side in sides
    ]
    likelihood = set_sketch.JointLikelihood(
        *sketches, *[np.full(300, side.shape[1]) for side in sides]
    )
    true_jaccard = shared / union.shape[1]
    assert np.equal(*sketches).mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (likelihood.may_reach(0.85, 1e-6) == (true_jaccard >= 0.85)).all()


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force(corpus, draw, size, threshold):
    originals = [prose(draw, draw.randint(40, 200)) for _ in range(40)]
    copies = [
        replace_random_words(draw, text, draw.randint(0, 6))
        for text in originals
        for _ in range(3)
    ]
    edit_chain = [prose(draw, 150)]
    for _ in range(15):
        edit_chain.append(replace_random_words(draw, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(19 + size)]
    threshold_pair = [
        " ".join(unique_words),
        " ".join(unique_words[: round(20 * threshold) + size - 1]),
    ]
    texts = [
        *originals,
        *copies,
        *edit_chain,
        *threshold_pair,
        "A b",
        "a  B\n",
        "b a",
        "É",
        "é",
        "",
        "",
    ]
    draw.shuffle(texts)
    component_ids = assert_matches_brute_force(corpus, texts, size, threshold)
    for first, last in (threshold_pair, edit_chain[:: len(edit_chain) - 1]):
        assert component_ids[texts.index(first)] == component_ids[texts.index(last)]


def test_oversized_buckets_do_not_lose_matches(corpus, draw, monkeypatch, as_if_large):
    monkeypatch.setattr(module, "CROWDED", 10)
    monkeypatch.setattr("strataframe.llm.tiles.BLOCK_LOAD", 16)
    article = prose(draw, 150)
    template = prose(draw, 120)
    pages = [f"{template} {prose(draw, draw.randint(5, 40))}" for _ in range(150)]
    texts = [
        replace_random_words(draw, article, draw.randint(0, 5)) for _ in range(150)
    ] + pages
    assert_matches_brute_force(
        corpus,
        texts + [replace_random_words(draw, page, 1) for page in pages[:30]],
        3,
        0.85,
    )


def test_handles_edge_case_rows(odd_corpus, odd_result):
    rows = odd_result(
        find_near_duplicates(odd_corpus), "n_shingles", "component_id", "kept"
    )
    assert [rows[doc_id].n_shingles for doc_id in range(7)] == [0, 0, 0, 1, 3, 1, 1]
    assert all(row.kept and row.component_id == doc_id for doc_id, row in rows.items())
    assert find_near_duplicates(odd_corpus.limit(0)).collect() == []


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(table):
    rows = [(None, "A b"), (5, "a b"), (5, "c d"), (3, "C D"), (None, "e"), (None, "E")]
    actual = find_near_duplicates(table("doc_id long, text string", rows)).collect()
    assert {row.text: (row.component_id, row.kept) for row in actual} == {
        **{"A b": (5, False), "a b": (5, True), "c d": (3, False), "C D": (3, True)},
        **{"e": (None, True), "E": (None, True)},
    }
