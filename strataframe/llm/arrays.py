"""NumPy helpers for ragged arrays stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs as two arrays, plus their counts. Values must be below 2**31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return keys >> 32, keys & 0xFFFFFFFF, np.diff(offsets)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous batches, each exceeding `budget` by less than its last row's cost."""
    return pairwise(run_offsets(lengths_to_offsets(costs)[:-1] // budget).tolist())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
