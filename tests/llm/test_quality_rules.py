"""Tests for quality metrics and the likelihood ratio against pure-Python references."""

import math
import re
from collections import Counter
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col, lit

from strataframe.llm.frames import WORD_PATTERN
from strataframe.llm.quality_rules import LikelihoodRatio, mark_trusted
from tests.llm.made_up import junk, prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(corpus, draw):
    alphabet = ["a", "b", "🙂", "#", "<", "\xa0", " ", " ", "\n", "\r", "\x0b"]
    texts = [
        "".join(draw.choices(alphabet, k=draw.randint(0, 400))) for _ in range(200)
    ]
    unique_words = [f"w{i}" for i in range(39)]
    texts += [
        "a a a a",
        " ".join(unique_words + unique_words[:13]),
        " ".join(unique_words + unique_words[:14]),
    ]
    scored_df = LikelihoodRatio((0,)).judge(corpus(texts)).orderBy("doc_id")
    assert scored_df.select(*METRIC_COLUMNS).collect() == list(map(measures, texts))


def test_log_ratio_matches_smoothed_multinomial_reference(corpus):
    texts = ["a b a b c", "a b c", "d d d e a"]
    ngrams = [
        [*words, *zip_longest(words, words[1:])] for words in map(str.split, texts)
    ]
    trusted = Counter(ngrams[0] + ngrams[1])
    raw = Counter(sum(ngrams, []))
    trusted_fraction = trusted.total() / raw.total()
    log_ratios = [
        [math.log((trusted[n] + 1) / (raw[n] * trusted_fraction + 1)) for n in doc]
        for doc in ngrams
    ]
    model = LikelihoodRatio.fit(corpus(texts), col("doc_id") < 2, smoothing=1)
    actual = [
        row.log_ratio for row in model.judge(corpus(texts)).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [sum(ratios) / len(ratios) for ratios in log_ratios], abs=1e-4
    )


def test_drops_junk_and_keeps_untrusted_prose_without_python_udf_or_shuffle(
    corpus, draw
):
    documents_df = corpus(
        [prose(draw, 150) for _ in range(400)] + [junk(draw, 80) for _ in range(80)]
    )
    labeled_df = mark_trusted(
        documents_df, documents_df.filter("doc_id < 250"), most_rows=200
    )
    assert labeled_df.filter("trusted").count() == 200
    scored_df = LikelihoodRatio.fit(labeled_df, col("trusted")).judge(documents_df)
    assert {row.doc_id for row in scored_df.collect() if row.kept} == set(range(400))
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_handles_edge_case_rows_with_no_trusted_documents(odd_corpus, odd_result):
    model = LikelihoodRatio.fit(odd_corpus, lit(None).cast("boolean"))
    for row in odd_result(
        model.judge(odd_corpus), *METRIC_COLUMNS, "log_ratio", "kept"
    ).values():
        assert tuple(row[name] for name in METRIC_COLUMNS) == measures(row.text)
        assert (row.log_ratio, row.kept) == (0, False)
    empty_df = odd_corpus.limit(0)
    assert LikelihoodRatio.fit(empty_df, lit(True)).judge(empty_df).collect() == []
