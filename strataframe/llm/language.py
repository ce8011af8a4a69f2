"""Document language identification using TF-IDF features of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strataframe.functions.columns import quoted_col
from strataframe.llm import ftrl
from strataframe.llm.arrays import lengths_to_offsets, run_offsets
from strataframe.llm.frames import unique_column_name, sanitize_text
from strataframe.llm.tasks import apply_text_udf
from strataframe.llm.texts import blocks, to_code_points, map_code_points
from strataframe.llm.training import balanced_sample, collect_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18

# Keep blocks small enough that a text's row index and a hash bucket can be packed into 32 bits.
BLOCK_BYTES = 1 << 18

# Augment each training text with excerpts of these lengths to improve accuracy on short documents.
EXCERPT_WORD_COUNTS = (2, 4, 8, 24)

# Hold out every Nth text of each language from training to calibrate the temperature.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A temperature-calibrated classifier with one sparse row of n-gram weights per language.

    `rarity` holds the inverse document frequency (IDF) of each hash bucket.
    """

    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        most_rows: int = 3_000,
        max_bytes: int = 8 << 20,
        l1: float = 0.02,
        l2: float = 0.01,
        label: str = "lang",
        text: str = "text",
    ) -> LanguageIdentifier:
        """Train on the documents that have a language label and at least one letter.

        Document frequencies are computed over all of them. The weights are trained on a sample of
        untruncated texts, balanced across languages and capped at `most_rows` and `max_bytes`.
        """
        labelled = documents.select(
            sanitize_text(text).alias("text"),
            quoted_col(label).cast("string").alias("label"),
        ).filter("label is not null")
        sample = collect_texts(balanced_sample(labelled, "text", most_rows), max_bytes)
        return cls.from_sample(sample, _compute_idf(labelled.select("text")), l1, l2)

    @classmethod
    def from_sample(
        cls, sample: pa.Table, idf: np.ndarray, l1: float, l2: float
    ) -> LanguageIdentifier:
        """Train and calibrate on a table of `text` and `label`, given each hash bucket's IDF."""
        pairs = zip(sample["text"].to_pylist(), sample["label"].to_pylist())
        examples = [
            (text, label) for text, label in pairs if any(map(str.isalpha, text))
        ]
        examples.sort(key=lambda example: example[1])
        languages, class_starts, class_ids = np.unique(
            [label for _, label in examples], return_index=True, return_inverse=True
        )
        if not examples:
            return cls((), idf, np.zeros((1, len(idf)), np.float32), 1.0)
        held_out = (
            np.arange(len(class_ids)) - class_starts[class_ids] + 1
        ) % CALIBRATION_STRIDE == 0

        def featurize(mask: np.ndarray) -> tuple[ftrl.SparseRows, np.ndarray]:
            texts = [
                excerpt
                for i in np.flatnonzero(mask)
                for excerpt in _extract_excerpts(examples[i][0])
            ]
            labels = np.repeat(class_ids[mask], len(EXCERPT_WORD_COUNTS) + 1)
            return _compute_tf_idf(pa.array(texts, pa.string()), idf), labels

        weights = ftrl.train(*featurize(~held_out), (len(languages), len(idf)), l1, l2)
        features, labels = featurize(held_out)
        temperature = ftrl.fit_temperature(features.logits(weights), labels)
        return cls(tuple(languages.tolist()), idf, weights, temperature)

    def predict(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred` and its calibrated probability `score`, based on each document's full text.

        Texts that are null or have no letters get `und` with a score of 0, as do all texts if the
        model has no languages. Identical texts get identical predictions.
        """
        temp_col = unique_column_name(documents, "found")
        schema = "struct<lang_pred: string, score: double>"
        prediction = apply_text_udf(
            documents.sparkSession, self.identify, text, schema, BLOCK_BYTES
        )
        fields = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
        return (
            documents.withColumn(temp_col, prediction)
            .withColumns(fields)
            .drop(temp_col)
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score for an in-memory array of texts."""
        features = _compute_tf_idf(texts, self.rarity)
        probs = ftrl.softmax(features.logits(self.weights) / self.temperature)
        is_classifiable = (np.diff(features.offsets) > 0) & bool(self.languages)
        class_ids = np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        scores = pa.array(probs.max(axis=1) * is_classifiable)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _extract_excerpts(text: str) -> list[str]:
    words = text.split()
    starts = np.linspace(0, len(words), len(EXCERPT_WORD_COUNTS) + 2, dtype=int)[1:]
    return [
        text,
        *(
            " ".join(words[i : i + size])
            for i, size in zip(starts, EXCERPT_WORD_COUNTS)
        ),
    ]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket over all texts that contain a letter."""
    num_buckets = 1 << BUCKET_BITS

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the document count.
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                ngram_counts = _count_ngrams(block)
                counts += np.bincount(ngram_counts.columns, minlength=len(counts))
                counts[num_buckets] += np.count_nonzero(np.diff(ngram_counts.offsets))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_doc_frequencies, "bucket long, texts long")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), num_buckets + 1
    )
    return (1 + np.log((1 + counts[num_buckets]) / (1 + counts[:num_buckets]))).astype(
        np.float32
    )


def _count_ngrams(texts: pa.Array) -> ftrl.SparseRows:
    """Count a block's hashed n-grams, lowercasing letters and mapping the rest to one separator."""
    code_points, offsets = to_code_points(texts)
    letters = map_code_points(
        code_points, lambda char: ord(char.lower()[0]) * char.isalpha(), np.uint32
    )
    # Pad both sides of each text with separators so that n-grams do not span adjacent texts.
    padding = MAX_NGRAM_LENGTH - 1
    letters = np.insert(letters, np.repeat(offsets, padding), 0)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets) + padding)

    keys, hashes = [], np.zeros_like(key_prefixes)
    for pos in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[pos:][: len(key_prefixes)]
        ) * np.uint32(0x9E3779B1)
        buckets = (hashes * np.uint32(0x85EBCA6B + 2 * pos)) >> (32 - BUCKET_BITS)
        keys.append((key_prefixes | buckets)[hashes != 0])
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    columns = (keys & ((1 << BUCKET_BITS) - 1)).astype(np.intp)
    return ftrl.SparseRows(
        columns, np.diff(runs).astype(np.float32), keys.searchsorted(row_prefixes)
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> ftrl.SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    block_counts = [
        _count_ngrams(block) for block in [texts[:0], *blocks(texts, BLOCK_BYTES)]
    ]
    columns = np.concatenate([counts.columns for counts in block_counts])
    values = (
        1 + np.log(np.concatenate([counts.values for counts in block_counts]))
    ) * idf[columns]
    row_lengths = np.concatenate([np.diff(counts.offsets) for counts in block_counts])
    features = ftrl.SparseRows(columns, values, lengths_to_offsets(row_lengths))
    values /= np.repeat(
        np.sqrt(features.sums(values * values), dtype=np.float32), row_lengths
    )
    return features
