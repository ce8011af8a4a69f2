"""Compute word shingle sets for text similarity comparisons."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strataframe.llm.arrays import splitmix64, lengths_to_offsets, ranges
from strataframe.llm.texts import split_words


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, plus per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words yields a single
    shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Pad each text with zeros so that a short text still fills one shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_words - 1), 0
    )
    window_hashes = np.zeros(max(len(padded) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        window_hashes = splitmix64(
            window_hashes + padded[position:][: len(window_hashes)]
        )

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = window_hashes[
        ranges(lengths_to_offsets(n_words + shingle_words - 1)[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
