"""Small corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds documents from texts, with IDs from 0 and 3 rotating sources."""
    schema = "doc_id long, text string, source string"
    return lambda texts: table(
        schema, [(i, text, f"s{i % 3}") for i, text in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def odd_corpus(corpus, table):
    """Return a corpus of edge-case texts, a duplicate row and nulls, with colliding column names."""
    extra_rows = [(90, "ta re mi", "s0")] * 2 + [
        (None, "lo ver", None),
        (None, None, None),
    ]
    df = corpus(EDGE_CASE_TEXTS).union(
        table("doc_id long, text string, source string", extra_rows)
    )
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


@pytest.fixture(scope="session")
def odd_result(odd_corpus):
    """Return a function that checks a result preserves `odd_corpus` and returns its rows by ID."""

    def check_result(result_df, *added_cols):
        passthrough_cols = [
            name for name in odd_corpus.columns if name.lower() not in added_cols
        ]
        assert sorted(result_df.columns) == sorted([*passthrough_cols, *added_cols])
        rows = result_df.collect()
        actual, expected = (
            sorted(
                repr([row[name] for name in passthrough_cols]) for row in collected_rows
            )
            for collected_rows in (rows, odd_corpus.collect())
        )
        assert actual == expected
        return {row.doc_id: row for row in rows if row.doc_id is not None or row.text}

    return check_result
