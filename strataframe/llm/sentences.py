"""Split texts into sentences of normalised words, reversing common word obfuscations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataframe.llm.arrays import count_distinct_pairs, offsets_to_row_indices
from strataframe.llm.texts import split_words

# Longer words and sentences are split rather than truncated, so no text is dropped.
MAX_WORD_LENGTH = 32
MAX_SENTENCE_LENGTH = 48

# Minimum number of consecutive single letters that are merged into one word.
MIN_SPELLED_LETTERS = 3


class Sentences(NamedTuple):
    """Sparse bag-of-words representation of sentences.

    `owners` (sentence index) and `codes` (vocabulary index) have one entry per distinct word of
    each sentence. `texts` holds the index of each sentence's source text.
    """

    vocabulary: pa.Array
    owners: np.ndarray
    codes: np.ndarray
    texts: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over the distinct words of each sentence."""
        return np.bincount(self.owners, word_values[self.codes], len(self.texts))


def split_sentences(texts: pa.Array) -> Sentences:
    """Split at newlines and after `.`, `!` and `?`. Lowercase words and strip non-letters."""
    delimited = pc.replace_substring(texts, "\n", " . ")
    words = split_words(
        pc.replace_substring_regex(delimited, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"\PL+", ""
    )
    is_sentence_end = pc.not_equal(
        pc.ascii_rtrim(words.vocabulary, ".!?"), words.vocabulary
    )
    text_indices = offsets_to_row_indices(words.offsets)
    is_text_start = np.diff(text_indices, prepend=-1) > 0
    is_sentence_start = is_text_start | np.roll(
        is_sentence_end.to_numpy(zero_copy_only=False)[words.codes], 1
    )
    is_sentence_start = (
        _positions_within_runs(is_sentence_start) % MAX_SENTENCE_LENGTH == 0
    )

    vocabulary, codes = _merge_spelled_words(normalized, words.codes, is_text_start)
    encoded = vocabulary.dictionary_encode()
    sentence_indices, codes, _ = count_distinct_pairs(
        np.cumsum(is_sentence_start) - 1, encoded.indices.to_numpy()[codes]
    )
    return Sentences(
        encoded.dictionary, sentence_indices, codes, text_indices[is_sentence_start]
    )


def _positions_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)


def _merge_spelled_words(
    vocabulary: pa.Array, codes: np.ndarray, is_text_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each run of single letters with the word that the run spells."""
    letter_indices = np.flatnonzero((pc.utf8_length(vocabulary).to_numpy() == 1)[codes])
    is_run_start = (np.diff(letter_indices, prepend=-2) > 1) | is_text_start[
        letter_indices
    ]
    starts = np.flatnonzero(_positions_within_runs(is_run_start) % MAX_WORD_LENGTH == 0)
    ends = np.append(starts, len(letter_indices))[1:]
    starts, ends = (
        starts[ends - starts >= MIN_SPELLED_LETTERS],
        ends[ends - starts >= MIN_SPELLED_LETTERS],
    )
    letters = "".join(vocabulary.take(codes[letter_indices]).to_pylist())
    spelled_words = pa.array(
        [letters[start:end] for start, end in zip(starts, ends)], vocabulary.type
    )
    codes = codes.copy()
    codes[letter_indices[starts]] = len(vocabulary) + np.arange(len(spelled_words))
    return pa.concat_arrays([vocabulary, spelled_words]), codes
