"""Score document quality with an additive model over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strataframe.llm.additive_model import AdditiveModel
from strataframe.llm.arrays import (
    count_distinct_pairs,
    sigmoid,
    splitmix64,
    offsets_to_row_indices,
)
from strataframe.llm.frames import WORD_PATTERN
from strataframe.llm.tasks import apply_text_udf
from strataframe.llm.texts import (
    to_code_points,
    split_lines,
    map_code_points,
    split_words,
)
from strataframe.llm.training import labelled_sample

# Order matters: a character belongs to the first class whose predicate matches.
_CHAR_CLASS_PREDICATES = {
    "upper": str.isupper,
    "other_letter": str.isalpha,
    "digit": str.isdigit,
    "space": str.isspace,
    "exclamation": "!?".__contains__,
    "punctuation": ".,;:'\"()-".__contains__,
    "symbol": bool,
}

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASS_PREDICATES),
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """Lookup-table model that maps a text's `FEATURES` to the probability it is high quality."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        most_rows: int = 10_000,
        label: str = "quality",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> QualityClassifier:
        """Train on at most `most_rows` documents that `labels` marks as good (1) or bad (0).

        The sample is class-balanced as far as the available rows allow. Features are computed on
        the executors. Null labels and texts without words are excluded. With no labels every text
        scores 0.5, and with a single class every text is predicted to be of that class.
        """
        sample = labelled_sample(documents, labels, label, most_rows, id_column, text)
        spark = documents.sparkSession
        features = apply_text_udf(
            spark, _extract_features_arrow, "text", "array<double>"
        ).alias("features")
        repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
        examples = repartitioned.filter(col("text").rlike(WORD_PATTERN)).select(
            "draw", "label", features
        )
        collected = examples.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        feature_matrix = (
            pc.list_flatten(collected["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(feature_matrix, collected["label"].to_numpy()))

    def score(
        self, documents: DataFrame, threshold: float = 0.3, text: str = "text"
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for each full text.

        A text that is null or has no words scores 0. Identical texts get the same score.
        """
        score = apply_text_udf(
            documents.sparkSession, self.probabilities, text, "double"
        )
        scored = documents.withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Score an in-memory array of texts."""
        feature_matrix = extract_text_features(texts)
        has_words = feature_matrix[:, FEATURES.index("words")] > 0
        return pa.array(sigmoid(self.model.log_odds(feature_matrix)) * has_words)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text."""

    def sum_by_text(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    words = split_words(texts)
    lines = split_lines(texts)
    text_indices = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    distinct_word_text_indices, _, frequencies = count_distinct_pairs(
        text_indices, words.codes
    )
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, distinct_word_text_indices, frequencies)

    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    first = words.codes[bigram_starts].astype(np.uint64)
    second = words.codes[bigram_starts + 1].astype(np.uint64)
    bigram_hashes = (
        splitmix64(first << np.uint64(32) | second) >> np.uint64(33)
    ).astype(np.int64)
    bigram_text_indices, _, bigram_counts = count_distinct_pairs(
        text_indices[bigram_starts], bigram_hashes
    )
    line_text_indices, _, line_counts = count_distinct_pairs(
        offsets_to_row_indices(lines.offsets), lines.codes
    )

    per_word = [
        sum_by_text(text_indices, word_lengths),
        sum_by_text(text_indices, word_lengths <= 3),
        sum_by_text(distinct_word_text_indices),
        max_frequency,
        sum_by_text(text_indices[bigram_starts], first == second),
        sum_by_text(bigram_text_indices, bigram_counts - 1),
    ] / np.maximum(n_words, 1)
    per_line = [n_words, sum_by_text(line_text_indices, line_counts - 1)] / np.diff(
        lines.offsets
    ).clip(min=1)
    return np.column_stack([_char_class_ratios(texts), n_words, *per_word, *per_line])


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    predicates = list(_CHAR_CLASS_PREDICATES.values())
    char_classes = map_code_points(
        code_points,
        lambda char: [predicate(char) for predicate in predicates].index(True),
        np.uint8,
    )
    counts = np.bincount(
        offsets_to_row_indices(offsets) * len(predicates) + char_classes,
        None,
        len(texts) * len(predicates),
    )
    return (
        counts.reshape(-1, len(predicates)) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _extract_features_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_text_features(texts)))
