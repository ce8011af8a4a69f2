"""Kernel jittering (DeCoste and Schölkopf, 2002): mapping obfuscated words to their landmarks.

A short word with two inserted letters retains few of its four-character subsequences, so the kernel
alone rates it no more similar to the original than many benign words. However, the full original is
still a subsequence of it. Such a word is assigned the kernel row of the matching landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataframe.llm.texts import to_code_points

MAX_INSERTIONS = 2

# Shorter words too often occur inside another word, or become another word after one deletion.
MIN_WORD_LENGTH = 4
MIN_WORD_LENGTH_FOR_GAP = 5

# A landmark is jittered only if it occurs at least this many times per benign word it matches.
OCCURRENCES_PER_FALSE_POSITIVE = 50

_WORD_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ObfuscationMatcher:
    """Landmarks to match in obfuscated form, with an allowlist of benign lookalike words."""

    landmarks: pa.Array
    harmless: pa.Array

    @classmethod
    def fit(
        cls, landmarks: pa.Array, counts: np.ndarray, benign_words: pa.Array
    ) -> ObfuscationMatcher:
        """Select landmarks that match few `benign_words`, a proxy for unseen false positives."""
        matches = match_obfuscated_words(benign_words, landmarks)
        false_positives = np.bincount(matches[matches >= 0], minlength=len(landmarks))
        is_distinctive = pa.array(
            counts >= OCCURRENCES_PER_FALSE_POSITIVE * false_positives, pa.bool_()
        )
        return cls(
            landmarks.filter(is_distinctive),
            benign_words.filter(pa.array(matches >= 0)),
        )

    def restored(self, words: pa.Array) -> pa.Array:
        """Replace each obfuscated word with its landmark, leaving other words unchanged."""
        matches = match_obfuscated_words(words, self.landmarks)
        is_benign = pc.is_in(words, self.harmless).to_numpy(zero_copy_only=False)
        replacements = self.landmarks.take(
            pa.array(matches, mask=is_benign | (matches < 0))
        )
        return pc.coalesce(replacements.cast(words.type), words)


def match_obfuscated_words(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Return the index of the landmark that each word matches, or -1 if there is none.

    A match may have up to `MAX_INSERTIONS` inserted letters or one interior deletion. If several
    landmarks match, one that needs the fewest insertions is chosen.
    """
    indexed_landmarks = enumerate(landmarks.to_pylist())
    exact_forms = {
        word: idx for idx, word in indexed_landmarks if len(word) >= MIN_WORD_LENGTH
    }
    deletion_forms = {
        word[:pos] + word[pos + 1 :]: idx
        for word, idx in exact_forms.items()
        if len(word) >= MIN_WORD_LENGTH_FOR_GAP
        for pos in range(1, len(word) - 1)
    }
    matches = np.full(len(words), -1)
    encoded_words = to_code_points(words)
    for num_insertions in range(MAX_INSERTIONS, -1, -1):
        forms = exact_forms if num_insertions else deletion_forms | exact_forms
        sizes = set(map(len, forms))
        keys = np.zeros(len(forms), np.uint64)
        encoded_forms = to_code_points(pa.array(list(forms), pa.string()))
        for indices, hashes in _iter_subsequence_hashes(*encoded_forms, sizes, 0):
            keys[indices] = hashes[:, 0]
        order = np.argsort(keys)
        keys = keys[order]
        landmark_indices = np.array(list(forms.values()))[order]
        for indices, hashes in _iter_subsequence_hashes(
            *encoded_words, sizes, num_insertions
        ):
            positions = keys.searchsorted(hashes).clip(max=len(keys) - 1)
            rows, _ = hits = np.nonzero(keys[positions] == hashes)
            matches[indices[rows]] = landmark_indices[positions[hits]]
    return matches


def _iter_subsequence_hashes(
    code_points: np.ndarray, offsets: np.ndarray, sizes: set[int], num_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and hashes of their subsequences with `num_deletions` deletions.

    Only words whose length after the deletions is in `sizes` are included.
    """
    lengths = np.diff(offsets)
    for size in sizes:
        length = size + num_deletions
        positions = np.array(list(combinations(range(length), size)))
        hash_matrix = np.zeros((len(positions), length), np.uint64)
        multipliers = np.random.default_rng(size).integers(
            1 << 64, size=size, dtype=np.uint64
        )
        np.put_along_axis(hash_matrix, positions, multipliers[None], axis=1)
        word_indices = np.flatnonzero(lengths == length)
        for start in range(0, len(word_indices), _WORD_BATCH_SIZE):
            batch = word_indices[start : start + _WORD_BATCH_SIZE]
            yield batch, code_points[
                offsets[batch, None] + np.arange(length)
            ] @ hash_matrix.T
