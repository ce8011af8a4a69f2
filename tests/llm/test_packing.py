"""Tests for bin completion against exhaustive search, and packed tokens against tokenizer output."""

import os
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strataframe.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from strataframe.llm.jobs import TOKENIZER_FILE, load_corpus_encoder
from strataframe.llm.packing import assemble_sequences, pack_sequences
from strataframe.llm.texts import WordCache
from strataframe.llm.tokens import TextEncoder
from tests.llm.made_up import prose


@pytest.fixture(scope="module")
def encoder():
    return load_corpus_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over all subsets."""
    best = [(0, capacity)] + [(len(lengths) + 1, 0)] * ((1 << len(lengths)) - 1)
    for subset, (num_bins, load) in enumerate(best):
        for item, length in enumerate(lengths):
            candidate = (
                (num_bins, load + length)
                if load + length <= capacity
                else (num_bins + 1, length)
            )
            best[subset | 1 << item] = min(best[subset | 1 << item], candidate)
    return best[-1][0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(15, 55) | st.integers(1, 100), max_size=11))
def test_pack_bins_finds_optimal_bin_count(lengths):
    bins = pack_bins(lengths, 100, steps=10**6)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert all(sum(items) <= 100 for items in bins)
    assert (
        bin_count_lower_bound(lengths, 100)
        <= len(bins)
        == optimal_bin_count(lengths, 100)
    )


def test_pack_bins_beats_best_fit_and_falls_back_with_zero_steps(draw):
    length_pairs = [(draw.randint(260, 370), draw.randint(260, 370)) for _ in range(30)]
    lengths = [length for a, b in length_pairs for length in (a, b, 1000 - a - b)]
    assert len(pack_bins(lengths, 1000, steps=5000)) < len(
        best_fit_decreasing(lengths, 1000)
    )
    assert pack_bins(lengths, 1000, steps=0) == best_fit_decreasing(lengths, 1000)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aB'sΣ1.́ \n\t\x0b\x0c\x1c\x85\xa0") | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    texts = [*texts, f"{texts[0]}<|endoftext|> {texts[-1]}"]
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_ids, _ = TextEncoder(path, end_id=50256).encode(pa.array(["two  words\n"]))
    assert token_ids.tolist() == [
        *Tokenizer.from_file(path).encode("two  words\n").ids,
        50256,
    ]


def test_word_cache_returns_correct_values_when_full(draw):
    cache = WordCache(pa.compute.utf8_length, most_bytes=300)
    for _ in range(30):
        words = list(set(prose(draw, 30).split()))
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))


def verify_packed_sequences(pieces, documents_df, tokenize, capacity):
    """Assert that pieces match the document tokens and are contiguous. Return sequence lengths."""
    expected = [
        (row.doc_id, start // capacity, start, token_ids[start : start + capacity])
        for row in documents_df.collect()
        for token_ids in [tokenize(row.text)]
        for start in range(0, len(token_ids), capacity)
    ]
    actual = [
        (p.doc_id, p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_underfilled_sequences_are_repacked_across_partitions(corpus, ids_of, draw):
    documents_df = corpus(
        [prose(draw, draw.randint(1, 90)) for _ in range(400)]
    ).repartition(16)
    packed_df = pack_sequences(documents_df, load_corpus_encoder(), 128)
    pieces = packed_df.collect()
    sequence_lengths = verify_packed_sequences(pieces, documents_df, ids_of, 128)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 128 + 2

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == sequence_lengths
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert piece.offset in sequences[piece.sequence_id].offsets


def test_packs_all_edge_case_rows(odd_corpus, ids_of):
    verify_packed_sequences(
        pack_sequences(odd_corpus, load_corpus_encoder()).collect(),
        odd_corpus,
        ids_of,
        2048,
    )
    assert pack_sequences(odd_corpus.limit(0), load_corpus_encoder()).collect() == []


def test_document_at_exact_capacity_is_not_split(corpus):
    pieces = pack_sequences(
        corpus(["a b c", "a b c d"]), load_corpus_encoder(), 4
    ).collect()
    assert sorted((p.doc_id, p.length) for p in pieces) == [(0, 4), (1, 1), (1, 4)]
