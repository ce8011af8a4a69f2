"""Filter documents by their similarity to a trusted corpus, using only Spark SQL expressions.

Unigrams and bigrams are hashed into buckets, and the trusted and raw corpora are each modelled as a
multinomial over those buckets (Xie et al., 2023). A document's score is its mean log-likelihood
ratio per n-gram. Length and repetition rules take precedence over the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm.frames import (
    WORD_PATTERN,
    bind_once,
    unique_column_name,
    sanitize_text,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Log ratios are quantised to integer multiples of this, so their sum is exact in any order.
LOG_RATIO_RESOLUTION = 1e-4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted to raw probability, in units of `LOG_RATIO_RESOLUTION`."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted: Column,
        *,
        buckets: int = 1 << 15,
        smoothing: float = 5.0,
        text: str = "text",
    ) -> LikelihoodRatio:
        """Count the n-grams of all documents, and of those where `trusted` is true, in one pass.

        Both multinomials get the same uniform prior, equivalent to `smoothing` trusted n-grams per
        bucket. Sparse buckets therefore have a log ratio near 0, and all log ratios are 0 if no
        document is trusted.
        """
        ngrams = bind_once(_hash_words(_words(sanitize_text(text))), _hash_ngrams)
        rows = documents.select(trusted.alias("trusted"), ngrams.alias("ngrams"))
        counts = (
            rows.select("trusted", explode_outer("ngrams").alias("ngram"))
            .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
            .agg(count_if("trusted").alias("trusted"), F.count("*").alias("raw"))
            .collect()
        )
        counts = [row for row in counts if row.bucket is not None]
        trusted_fraction = sum(row.trusted for row in counts) / max(
            sum(row.raw for row in counts), 1
        )
        log_ratios = [0] * buckets
        for bucket, trusted_count, raw_count in counts:
            ratio = (trusted_count + smoothing) / (
                raw_count * trusted_fraction + smoothing
            )
            log_ratios[bucket] = round(math.log(ratio) / LOG_RATIO_RESOLUTION)
        return cls(tuple(log_ratios))

    def judge(
        self,
        documents: DataFrame,
        *,
        threshold: float = -0.1,
        min_words: int = 50,
        max_repeated_percent: int = 50,
        text: str = "text",
    ) -> DataFrame:
        """Add quality metrics and filter flags for each full text, without a shuffle.

        - `n_words`, `word_chars` (total code points in words) and `n_symbols`
        - `n_dup_lines`: lines that contain a word and duplicate an earlier line
        - `n_repeat_words`: words covered by a trigram that occurs more than once
        - `log_ratio`: the mean over all n-grams, in nats; 0 if there are no words
        - `base_failed`: the text has too few words or too many repeated words
        - `kept`: not `base_failed`, and `log_ratio` is at least `threshold`

        A null text has no words and is not kept. Identical texts get the same result.
        """
        # Passed as a single string literal, which the optimiser constant-folds into an array.
        lookup_table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<int>"
        )

        def mean_log_ratio(hashes: Column) -> Column:
            total = aggregate(
                _hash_ngrams(hashes),
                lit(0).cast("long"),
                lambda acc, ngram: acc
                + lookup_table[pmod(ngram, len(self.log_ratios)).cast("int")],
            )
            return total * LOG_RATIO_RESOLUTION / greatest(2 * size(hashes), lit(1))

        def build_metrics_struct(
            text_col: Column, words: Column, hashes: Column
        ) -> Column:
            counts = [
                size(words),
                length(concat_ws("", words)),
                regexp_count(text_col, lit(SYMBOL_PATTERN)),
                _count_duplicate_lines(text_col),
                _count_repeated_words(hashes),
            ]
            return struct(
                *[count.cast("long") for count in counts], mean_log_ratio(hashes)
            )

        def compute_metrics(text_col: Column) -> Column:
            return bind_once(
                _words(text_col),
                lambda words: bind_once(
                    _hash_words(words), partial(build_metrics_struct, text_col, words)
                ),
            )

        # A generator is evaluated once per row, even if later filters or projections are pushed down.
        metric_names = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "log_ratio",
        ]
        temp_names = {
            name: unique_column_name(documents, name) for name in metric_names
        }
        metrics = inline(transform(array(sanitize_text(text)), compute_metrics)).alias(
            *temp_names.values()
        )
        rows = documents.select("*", metrics).withColumns(
            {name: col(temp) for name, temp in temp_names.items()}
        )
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        failed = (n_words < min_words) | (
            100 * n_repeated > max_repeated_percent * n_words
        )
        flags = {
            "base_failed": failed,
            "kept": ~failed & (col("log_ratio") >= threshold),
        }
        return rows.drop(*temp_names.values()).withColumns(flags)


def mark_trusted(
    documents: DataFrame,
    trusted_ids: DataFrame,
    most_rows: int = 200_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Flag a hash-based sample of at most `most_rows` ids as `trusted`, using a broadcast join."""
    join_key = unique_column_name(documents, "chosen")
    ids = trusted_ids.select(quoted_col(id_column).alias(join_key)).dropna().distinct()
    sample = broadcast(ids.orderBy(xxhash64(join_key), join_key).limit(most_rows))
    joined = documents.join(sample, quoted_col(id_column) == col(join_key), "left")
    return joined.withColumn("trusted", col(join_key).isNotNull()).drop(join_key)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_ngrams(hashes: Column) -> Column:
    """Return the unigram and bigram hashes. The last word is paired with the end of the text."""
    next_hashes = F.slice(hashes, 2, size(hashes))
    return concat(hashes, zip_with(hashes, next_hashes, lambda a, b: xxhash64(a, b)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""
    word_offsets = range(WINDOW_WORDS)

    def build_window(_: Column, start: Column) -> Column:
        window_hash = xxhash64(*[hashes[start + offset] for offset in word_offsets])
        return struct(window_hash.alias("words"), start.alias("start"))

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                [get(sorted_windows, index + offset)["words"] for offset in (-1, 1)]
            )

        duplicates = F.filter(sorted_windows, is_duplicate)
        positions = transform(
            duplicates,
            lambda window: array(
                *[window["start"] + offset for offset in word_offsets]
            ),
        )
        return size(array_distinct(flatten(positions)))

    starts = F.slice(hashes, WINDOW_WORDS, size(hashes))
    return bind_once(sort_array(transform(starts, build_window)), count_covered_words)
