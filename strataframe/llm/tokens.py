"""Turning texts into token ids inside a task."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strataframe.llm.arrays import lengths_to_offsets
from strataframe.llm.texts import WordCache, blocks, split_words


class TextEncoder:
    """A tokenizer file's content, ready to be sent to the executors.

    Set `word_by_word` for a tokenizer that drops white space and lets no token span it. Each
    distinct word is then encoded once per worker, which gives the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int = 0, word_by_word: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        self._cache = WordCache(self._ids) if word_by_word else None
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the offsets of the texts."""
        if self._cache:
            words = split_words(texts)
            lists = self._cache(words.vocabulary).take(words.codes)
            offsets = lists.offsets.to_numpy()[words.offsets]
        else:
            lists = self._ids(texts)
            offsets = lists.offsets.to_numpy()
        ids = np.insert(lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # A task has one core, so the tokenizer must not start a thread for each of the host's.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for block in blocks(texts, 1 << 20):
            encoded = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encoded]
            offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64)).astype(
                np.int32
            )
            ids = np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1])
            parts.append(pa.ListArray.from_arrays(offsets, ids))
        return pa.concat_arrays(parts)
