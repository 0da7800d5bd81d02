"""Synthetic texts and helpers for asserting that an operator preserves its input rows."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ich keit ü ä ver ge ß tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ы ж".split(),
}


def generate_prose(seed, n_words, language="en"):
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


LONG_TEXT = generate_prose("long", 70_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", "web"),
    (4, LONG_TEXT, "en", "books"),
    (5, generate_prose(5, 40), "en", "web"),
    (5, generate_prose(5, 40), "en", "web"),
    (5, generate_prose(6, 40), "en", None),
    (None, generate_prose(7, 40), "en", "web"),
    (None, None, None, None),
    (-(2**63), "𝔘 \x00 é", "de", ""),
]


def count_row_occurrences(df, columns=None):
    """Count the occurrences of each distinct row, optionally using only a subset of columns."""
    return Counter(
        repr([row[name] for name in columns or df.columns]) for row in df.collect()
    )


def assert_rows_preserved(result_df, source_df, *added_columns):
    """Assert that the result has the same rows as the source, with only ``added_columns`` appended."""
    assert result_df.columns == [*source_df.columns, *added_columns]
    assert count_row_occurrences(result_df, source_df.columns) == count_row_occurrences(
        source_df
    )
