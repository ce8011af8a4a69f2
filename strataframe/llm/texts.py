"""Cutting a batch of texts into words and characters inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataframe.llm.arrays import lengths_to_offsets, split_by_budget

# What a text counts for in a block besides its bytes, which bounds the rows of a block too.
ROW_OVERHEAD_BYTES = 256


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Slice texts into blocks of about a given size. No text is cut."""
    for start, end in split_by_budget(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, block_bytes
    ):
        yield texts[start:end]


class TextSegments(NamedTuple):
    """The words or lines of some texts, as codes into the list of the distinct ones."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts at ASCII white space."""
    return _encode_non_empty(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts at line feeds, leaving out empty lines."""
    return _encode_non_empty(pc.split_pattern(texts, "\n"))


def _encode_non_empty(lists: pa.ListArray) -> TextSegments:
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TextSegments(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - empty.searchsorted(offsets),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and the offsets of the texts."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )
    points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_code_points(
    points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a function of one character to code points, calling it once per distinct one."""
    table = np.zeros(int(points.max(initial=0)) + 1, dtype)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [function(chr(point)) for point in present]
    return table[points]


class WordCache:
    """Remembers what a costly function gave for each word, in bounded memory.

    When it is full it keeps the half that it met first, which holds the frequent words.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """The function's value for each of some distinct words."""
        if self._words is None:
            self._words, self._values = words, self._compute(words)
            return self._values
        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        fresh = words.take(unknown)
        self._values = pa.concat_arrays([self._values, self._compute(fresh)])
        self._words = pa.concat_arrays([self._words, fresh])
        values = self._values.take(places)
        if self._words.nbytes + self._values.nbytes > self._most_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
