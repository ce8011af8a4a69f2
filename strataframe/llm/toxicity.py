"""Toxicity scoring with a sentence-level string-kernel support vector machine.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. It is
approximated with landmark words (Nystrom method), so a sentence's margin is a sum of per-word
contributions, which each worker computes once per distinct word. The kernel is jittered: an
obfuscated insult uses the kernel row of its landmark. A document's score is the maximum over its
sentences, regardless of document length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strataframe.llm.arrays import (
    count_distinct_pairs,
    sigmoid,
    lengths_to_offsets,
    ranges,
)
from strataframe.llm.jitter import ObfuscationMatcher
from strataframe.llm.sentences import MAX_WORD_LENGTH, Sentences, split_sentences
from strataframe.llm.string_kernel import LandmarkKernel
from strataframe.llm.svm import fit_sigmoid, fit_svm
from strataframe.llm.tasks import apply_text_udf
from strataframe.llm.texts import WordCache
from strataframe.llm.training import collect_texts, labelled_sample

# Prefix lengths used as stems when scoring cue words, so inflected forms share their counts.
STEM_LENGTHS = (3, 4, 5, 6, 7, MAX_WORD_LENGTH)

# Maximum number of occurrences of a stem counted per text.
MAX_VOTES = 3

# The SVM is solved on a working set. Each pass adds up to this many of the worst margin violators.
SENTENCES_PER_PASS = 1500
MAX_PASSES = 6


@dataclass(frozen=True)
class ToxicityClassifier:
    """An SVM over landmark words, calibrated on each document's maximum sentence margin."""

    kernel: LandmarkKernel
    jitter: ObfuscationMatcher
    coefficients: np.ndarray
    bias: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        most_rows: int = 4_000,
        most_bytes: int = 8 << 20,
        landmarks: int = 384,
        cost: float = 1.0,
        label: str = "toxic",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> ToxicityClassifier:
        """Train on sentences or longer texts that `labels` marks as toxic (1) or clean (0).

        Uses a class-balanced sample of at most `most_rows` whole texts and `most_bytes` in total.
        Null labels and empty texts are skipped. If either class is missing, every text scores 0.
        """
        sample = labelled_sample(documents, labels, label, most_rows, id_column, text)
        return cls.from_sample(collect_texts(sample, most_bytes), landmarks, cost)

    @classmethod
    def from_sample(
        cls, sample: pa.Table, num_landmarks: int, cost: float
    ) -> ToxicityClassifier:
        """Train on an Arrow table with `text` and `label` columns.

        Every sentence of a clean text is labelled clean. In a toxic text, the sentence with the
        highest cue score is labelled toxic, as is any other with a significant cue; the remaining
        sentences are excluded from training.
        """
        is_toxic = sample["label"].to_numpy() == 1
        sentences = split_sentences(sample["text"].combine_chunks())
        in_toxic_text = is_toxic[sentences.texts]
        if in_toxic_text.all() or not in_toxic_text.any():
            empty = sentences.vocabulary[:0]
            return cls(
                LandmarkKernel(empty),
                ObfuscationMatcher(empty, empty),
                np.zeros(0),
                0.0,
                0.0,
                -np.inf,
            )

        cue_scores = _compute_cue_scores(sentences, is_toxic)
        sentence_scores = _max_per_group(
            sentences.owners, cue_scores[sentences.codes], len(in_toxic_text)
        )
        thresholds = _max_per_group(
            sentences.texts, sentence_scores, len(is_toxic)
        ).clip(max=1)
        sentence_labels = np.where(
            in_toxic_text, sentence_scores >= thresholds[sentences.texts], -1
        )

        kernel = _select_landmarks(
            sentences, sentence_labels, cue_scores, num_landmarks
        )
        coefficients, bias, margins = _train_svm(
            sentences, sentence_labels, kernel, cost
        )
        max_margins = _max_per_group(
            sentences.texts, margins.clip(max=1), len(is_toxic)
        )
        has_sentences = np.isfinite(max_margins)
        matcher = _fit_obfuscation_matcher(
            sentences, sentence_labels, cue_scores, kernel
        )
        return cls(
            kernel,
            matcher,
            coefficients,
            bias,
            *fit_sigmoid(max_margins[has_sentences], is_toxic[has_sentences]),
        )

    def score(
        self, documents: DataFrame, threshold: float = 0.3, text: str = "text"
    ) -> DataFrame:
        """Score each full text, adding `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

        Null texts and texts without letters score 0. Identical texts get identical scores. A
        distinctive insult scores the same with up to two letters inserted or, if it has at least
        five letters, with one interior letter deleted.
        """
        score_func = partial(self.probabilities, cache=WordCache(self._word_margins))
        score = apply_text_udf(
            documents.sparkSession, score_func, text, "double", 4 << 20
        )
        scored = documents.withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def probabilities(
        self, texts: pa.Array, cache: WordCache | None = None
    ) -> pa.Array:
        """Return the toxicity probability of each text in an in-memory array."""
        sentences = split_sentences(texts)
        sums = sentences.sums(
            (cache or self._word_margins)(sentences.vocabulary).to_numpy()
        )
        has_words = (
            sentences.sums(pc.binary_length(sentences.vocabulary).to_numpy()) > 0
        )
        probs = sigmoid(self.slope * (sums + self.bias).clip(max=1) + self.intercept)
        return pa.array(
            _max_per_group(
                sentences.texts[has_words], probs[has_words], len(texts)
            ).clip(min=0)
        )

    def _word_margins(self, words: pa.Array) -> pa.Array:
        deobfuscated = self.jitter.restored(words)
        return pa.array(self.kernel.weighted_sums(deobfuscated, self.coefficients))


def _max_per_group(
    group_indices: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.full(num_groups, -np.inf)
    np.maximum.at(maxima, group_indices, values)
    return maxima


def _compute_cue_scores(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by its best stem's association with toxic texts; 1 is rarely reached by chance.

    The score is the log-likelihood ratio of the stem's capped counts, divided by the log of the
    vocabulary size.
    """
    text_indices = sentences.texts[sentences.owners]
    base_rate = is_toxic[text_indices].mean()
    cue_scores = np.zeros(len(sentences.vocabulary))
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            sentences.vocabulary, 0, length
        ).dictionary_encode()
        word_to_stem = stems.indices.to_numpy()
        pair_texts, pair_stems, counts = count_distinct_pairs(
            text_indices, word_to_stem[sentences.codes]
        )
        counts = counts.clip(max=MAX_VOTES)
        totals = np.bincount(pair_stems, counts, len(stems.dictionary))
        toxic_rate = (
            np.bincount(pair_stems, counts * is_toxic[pair_texts], len(totals))
            + base_rate
        ) / (totals + 1)
        # A cue must be several times as frequent in toxic texts; significance alone is not enough.
        min_rate = 3 * base_rate / (2 * base_rate + 1)
        kl_divergence = toxic_rate * np.log(toxic_rate / min_rate) + (
            1 - toxic_rate
        ) * np.log((1 - toxic_rate) / (1 - min_rate))
        cue_scores = np.maximum(
            cue_scores, (totals * kl_divergence * (toxic_rate > min_rate))[word_to_stem]
        )
    return cue_scores / np.log(len(cue_scores) + 1)


def _select_landmarks(
    sentences: Sentences,
    sentence_labels: np.ndarray,
    cue_scores: np.ndarray,
    num_landmarks: int,
) -> LandmarkKernel:
    """Build a kernel from the top toxic cue words and the most similar clean words (hard negatives)."""
    words, (toxic_counts, clean_counts) = sentences.vocabulary, _count_words_by_class(
        sentences, sentence_labels
    )
    relevance = (cue_scores + 1e-3) * toxic_counts / (toxic_counts + clean_counts + 1)
    cue_indices = _top_k_indices(relevance, num_landmarks * 2 // 3)
    similarity = LandmarkKernel(words.take(cue_indices)).weighted_sums(
        words, relevance[cue_indices]
    )
    similarity[cue_indices] = 0
    hard_negatives = _top_k_indices(
        similarity * np.log1p(clean_counts), num_landmarks - len(cue_indices)
    )
    return LandmarkKernel(words.take(np.concatenate([cue_indices, hard_negatives])))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to `k` largest positive values."""
    positive_indices = np.flatnonzero(values > 0)
    return positive_indices[np.argsort(-values[positive_indices], kind="stable")[:k]]


def _fit_obfuscation_matcher(
    sentences: Sentences,
    sentence_labels: np.ndarray,
    cue_scores: np.ndarray,
    kernel: LandmarkKernel,
) -> ObfuscationMatcher:
    """Fit a matcher for the landmarks that are significant cues and never occur in clean texts."""
    words, (toxic_counts, clean_counts) = sentences.vocabulary, _count_words_by_class(
        sentences, sentence_labels
    )
    is_landmark = pc.is_in(words, kernel.landmarks).to_numpy(zero_copy_only=False)
    insult_indices = np.flatnonzero(
        is_landmark & (cue_scores >= 1) & (clean_counts == 0) & (toxic_counts > 0)
    )
    clean_words = words.take(np.flatnonzero(clean_counts))
    return ObfuscationMatcher.fit(
        words.take(insult_indices), toxic_counts[insult_indices], clean_words
    )


def _count_words_by_class(
    sentences: Sentences, sentence_labels: np.ndarray
) -> list[np.ndarray]:
    """Return the number of toxic sentences and of clean sentences that contain each word."""
    word_labels = sentence_labels[sentences.owners]
    return [
        np.bincount(sentences.codes, word_labels == label, len(sentences.vocabulary))
        for label in (1, -1)
    ]


def _train_svm(
    sentences: Sentences,
    sentence_labels: np.ndarray,
    kernel: LandmarkKernel,
    cost: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Train the SVM and return the landmark coefficients, the bias and every sentence's margin."""
    whitening = kernel.whitening()
    rng = np.random.default_rng(0)
    word_indices, landmark_indices, values = kernel.entries(
        sentences.vocabulary, above=2e-3
    )
    indices_by_class = [
        rng.permutation(np.flatnonzero(sentence_labels == label)) for label in (1, -1)
    ]
    new_indices = np.concatenate(
        [indices[:SENTENCES_PER_PASS] for indices in indices_by_class]
    )
    working_set = new_indices[:0]
    features = np.zeros((0, whitening.shape[1]))
    for _ in range(MAX_PASSES):
        chunks = np.array_split(new_indices, len(new_indices) // 500 + 1)
        features = np.vstack(
            [
                features,
                *(
                    _compute_kernel_features(sentences, chunk, kernel) @ whitening
                    for chunk in chunks
                ),
            ]
        )
        working_set = np.concatenate([working_set, new_indices])
        weights, bias = fit_svm(features, sentence_labels[working_set], cost)
        coefficients = whitening @ weights
        word_margins = np.bincount(
            word_indices,
            values * coefficients[landmark_indices],
            len(sentences.vocabulary),
        )
        margins = sentences.sums(word_margins) + bias
        violations = (0.8 - sentence_labels * margins) * (sentence_labels != 0)
        violations[working_set] = 0
        new_indices = _top_k_indices(violations, SENTENCES_PER_PASS)
        if not len(new_indices):
            break
    return coefficients, bias, margins


def _compute_kernel_features(
    sentences: Sentences, sentence_indices: np.ndarray, kernel: LandmarkKernel
) -> np.ndarray:
    starts, ends = sentences.owners.searchsorted(
        [sentence_indices, sentence_indices + 1]
    )
    unique_codes, inverse = np.unique(
        sentences.codes[ranges(starts, ends - starts)], return_inverse=True
    )
    values = kernel.matrix(sentences.vocabulary.take(unique_codes))[inverse]
    return np.add.reduceat(values, lengths_to_offsets(ends - starts)[:-1])
