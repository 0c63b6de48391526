"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "place",
        "measures",
        "spans",
        "candidates",
        "fingerprint",
        "component_id",
        "score",
        "label",
        "kept",
    ),
    *(
        "shingles",
        "size",
        "start",
        "length",
        "ids",
        "salt",
        "item_id",
        "result",
        "part",
        "segments",
        "Key_",
        "a.b",
    ),
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve wi zo ñé üß".split()
_WORDS = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "n", "s", "r", "m")
]


def generate_words(count: int, seed: object) -> list[str]:
    return random.Random(str(seed)).choices(_WORDS, k=count)


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def documents(spark, rows):
    """Build a DataFrame from (id, text) pairs, or from plain texts with their zero-based index as the ID."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in both columns, empty and very long texts, and duplicate rows, IDs and texts."""
    text = generate_text(80, "odd")
    return [
        *(
            (1, None),
            (2, ""),
            (3, " \t\r\n"),
            (None, None),
            (None, generate_text(70, "unnamed")),
        ),
        *((4, text), (4, text), (4, generate_text(60, "other")), (5, text)),
        *(
            (6, generate_text(150_000, "long")),
            (7, "x" * 300_000),
            (8, "\0 😀 É é\N{NO-BREAK SPACE}e"),
        ),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
