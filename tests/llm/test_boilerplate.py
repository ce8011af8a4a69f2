"""Tests for cross-site boilerplate removal, checked against exact counts."""

from collections import defaultdict

import pytest

from strataframe.llm.boilerplate import remove_cross_site_lines

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("min_sites, sketch_bits", [(5, 10), (150, 7)])
def test_removes_only_lines_at_or_above_threshold(
    table, draw, as_if_large, min_sites, sketch_bits
):
    lines_by_site = defaultdict(list)
    for num_sites in range(1, 300):
        for site in draw.sample(range(300), num_sites):
            lines_by_site[site].append(
                (num_sites, draw.choice(["", " ", "\t"]) + f"on {num_sites} sites")
            )
    rows = [
        (site, "\n".join(line for _, line in lines), f"s{site}")
        for site, lines in lines_by_site.items()
    ]
    result_df = remove_cross_site_lines(
        table(SCHEMA, rows), min_sites, sketch_bits=sketch_bits
    )
    assert sorted(result_df.drop("source").collect()) == [
        (site, "\n".join(remaining), len(lines) - len(remaining))
        for site, lines in sorted(lines_by_site.items())
        for remaining in [[line for num_sites, line in lines if num_sites < min_sites]]
    ]


def test_preserves_single_site_repeats_and_blank_lines(table):
    rows = [(i, "menu\n\nown footer\n \nmenu\r\n", "big") for i in range(200)]
    rows += [(200, "menu\n\nnull footer", None), (201, "null footer", None)]
    actual = remove_cross_site_lines(table(SCHEMA, rows), 2).collect()
    assert len(actual) == len(rows)
    assert {(row.text, row.n_lines_removed) for row in actual} == {
        ("\nown footer\n \n", 2),
        ("\nnull footer", 1),
        ("null footer", 0),
    }


def test_keep_first_preserves_lines_in_first_document(table):
    rows = [
        (None, "story", "a"),
        (4, "story", "b"),
        (4, "story", "b"),
        (9, "story\nmore", "c"),
    ]
    actual = remove_cross_site_lines(table(SCHEMA, rows), 3, keep_first=True).collect()
    texts = sorted((row.source, row.text) for row in actual)
    assert texts == [("a", ""), ("b", "story"), ("b", "story"), ("c", "more")]


def test_handles_edge_case_rows(odd_corpus, odd_result):
    rows_by_id = odd_result(remove_cross_site_lines(odd_corpus, 2), "n_lines_removed")
    assert {row.n_lines_removed for row in rows_by_id.values()} == {0}
    assert remove_cross_site_lines(odd_corpus.limit(0)).collect() == []


def test_handles_document_with_many_lines(corpus):
    actual = remove_cross_site_lines(
        corpus(["nav", "nav\nbody\n" * 50_000]), 2
    ).collect()
    assert sorted(row.text for row in actual) == ["", "body\n" * 50_000]
