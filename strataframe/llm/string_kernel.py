"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

A word's features are its subsequences of four symbols, including start and end markers. Each
skipped character decays the subsequence's weight, so a word with an inserted or deleted character
stays similar to the original. The kernel is the squared cosine similarity of two feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from strataframe.llm.arrays import lengths_to_offsets, ranges, run_offsets
from strataframe.llm.texts import to_code_points

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.85
DEGREE = 2

# Positions of a subsequence's symbols, relative to its first symbol.
_SKIP_PATTERNS = np.array(
    [
        (0, *c)
        for c in combinations(
            range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
        )
    ]
)
_WORD_BATCH_SIZE = 2048
_FILTER_BITS = 20


class LandmarkKernel:
    """Evaluates the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: pa.Array):
        self.landmarks = landmarks
        parts = [
            (word_indices[rows], *rest)
            for word_indices, rows, *rest in _iter_subsequence_features(landmarks)
        ]
        empty = (np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0))
        landmark_indices, keys, weights = map(np.concatenate, zip(empty, *parts))
        order = np.argsort(keys, kind="stable")
        self._owners = landmark_indices[order]
        self._weights = weights[order]
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._starts = lengths_to_offsets(self._counts)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._keys >> (30 - _FILTER_BITS)] = True

    def blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (word indices, kernel rows), skipping words under two characters."""
        num_landmarks = len(self.landmarks)
        for word_indices, rows, keys, weights in _iter_subsequence_features(words):
            hits = np.flatnonzero(self._may_hold[keys >> (30 - _FILTER_BITS)])
            key_indices = self._keys.searchsorted(keys[hits]).clip(
                max=len(self._keys) - 1
            )
            counts = self._counts[key_indices] * (self._keys[key_indices] == keys[hits])
            postings = ranges(self._starts[key_indices], counts)
            hits = np.repeat(hits, counts)
            flat_indices = rows[hits] * num_landmarks + self._owners[postings]
            cosines = np.bincount(
                flat_indices,
                weights[hits] * self._weights[postings],
                len(word_indices) * num_landmarks,
            )
            yield word_indices, cosines.reshape(
                len(word_indices), num_landmarks
            ) ** DEGREE

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the dense kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for word_indices, block in self.blocks(words):
            values[word_indices] = block
        return values

    def entries(self, words: pa.Array, above: float) -> tuple[np.ndarray, ...]:
        """Return the entries of `matrix(words)` greater than `above` as (rows, columns, values)."""
        parts = [(np.zeros(0, "i4"), np.zeros(0, "i4"), np.zeros(0, "f4"))]
        for word_indices, block in self.blocks(words):
            rows, columns = coords = np.nonzero(block > above)
            parts.append(
                (
                    np.int32(word_indices[rows]),
                    np.int32(columns),
                    np.float32(block[coords]),
                )
            )
        return tuple(map(np.concatenate, zip(*parts)))

    def weighted_sums(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ coefficients` without materializing the matrix."""
        sums = np.zeros(len(words))
        for word_indices, block in self.blocks(words):
            sums[word_indices] = np.einsum("wl,l->w", block, coefficients)
        return sums

    def whitening(self) -> np.ndarray:
        """Return the Nystrom map from kernel rows to features whose dot product approximates the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )


def _iter_subsequence_features(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse features (word indices, rows, keys, weights) per batch of equal-length words."""
    code_points, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths + 2 >= SUBSEQUENCE_LENGTH]):
        positions = (np.arange(length + 2)[:, None, None] + _SKIP_PATTERNS).reshape(
            -1, SUBSEQUENCE_LENGTH
        )
        positions = positions[positions[:, -1] < length + 2]
        skip_counts = (
            positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
        ).astype(np.uint32)
        same_length_indices = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length_indices), _WORD_BATCH_SIZE):
            word_indices = same_length_indices[start : start + _WORD_BATCH_SIZE]
            symbols = np.ones((len(word_indices), length + 2), np.uint32)
            symbols[:, 1:-1] = code_points[
                offsets[word_indices, None] + np.arange(length)
            ]
            yield word_indices, *_build_unit_vectors(symbols, positions, skip_counts)


def _build_unit_vectors(
    symbols: np.ndarray, positions: np.ndarray, skip_counts: np.ndarray
) -> tuple:
    hashes = np.zeros((len(symbols), len(positions)), np.uint32)
    for column in positions.T:
        hashes = (hashes ^ (hashes >> 15) ^ symbols.take(column, axis=1)) * np.uint32(
            0x9E3779B1
        )
    # Pack the skip count into the lowest two bits so it stays with its hash through the sort.
    hashes = np.sort(hashes >> 2 << 2 | skip_counts, axis=1)
    keys = (np.arange(len(symbols))[:, None] << 30 | hashes >> 2).ravel()
    starts = run_offsets(keys)[:-1]
    weights = np.add.reduceat((DECAY ** np.arange(4))[hashes.ravel() & 3], starts)
    rows = keys[starts] >> 30
    return (
        rows,
        hashes.ravel()[starts] >> 2,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )
