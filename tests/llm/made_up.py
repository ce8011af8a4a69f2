"""Synthetic test data: artificial languages, low-quality text and raw corpus edge cases."""

from __future__ import annotations

import random

SYLLABLES = {
    "aa": "ta re mi son del ka lo ver in ash".split(),
    "bb": "zu ok brü gen ff ach ter wi lo in".split(),
    "cc": "é que ou ière ba çon lu del mi eau".split(),
    "dd": "да но ки ра ве ст ой ли".split(),
}

# Null, empty, blank, non-alphabetic, very long and non-Latin texts, plus a single huge word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "ta re mison " * 40_000,
    "ka" * 100_000,
    "語 🙂 \x00 İß",
]

# Column names that collide with the operators' output or temporary columns, or need quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "SCORE",
        "kept",
        "size",
        "slot",
        "n_words",
        "copies",
        "n_links",
        "row_number",
        "target",
    ),
    *(
        "id",
        "key",
        "_key",
        "node",
        "_bucket",
        "_places",
        "_found",
        "count",
        "a.b",
        "x y",
    ),
)


def prose(draw: random.Random, words: int, language: str = "aa") -> str:
    """Generate sentences and lines of synthetic words, in which short words recur."""
    parts = []
    for _ in range(words):
        word = "".join(
            draw.choices(SYLLABLES[language], k=draw.choice([1, 2, 2, 3, 3, 4]))
        )
        parts.append(word + draw.choices([" ", ". ", ".\n"], [30, 3, 1])[0])
    return "".join(parts).strip()


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text with all caps, symbols, menu separators or repeated words."""
    corrupt_word = draw.choice(
        [
            lambda w: w.upper() + "!!",
            lambda w: w + "###",
            lambda w: w + " |",
            lambda w: f"{w} " * 8,
        ]
    )
    return " ".join(map(corrupt_word, prose(draw, words).split()))


def replace_random_words(draw: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    words = text.split()
    for index in draw.sample(range(len(words)), num_edits):
        words[index] = f"x{draw.getrandbits(40)}"
    return " ".join(words)
