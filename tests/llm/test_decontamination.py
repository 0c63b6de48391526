"""Tests for benchmark leak detection, checked against a brute-force comparison of every window with every item."""

import math
import random
from collections import Counter
from functools import reduce

import pytest
import regex
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.samples import make_df
from watchlake.llm import joins
from watchlake.llm.decontamination import (
    WORD,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)

INSTRUCTION = generate_text(12, "instruction")
BENCHMARK_ITEMS = [generate_text(size, size) for size in (5, 14, 40, 41, 60)] + [
    f"{INSTRUCTION} {generate_text(28, seed)}" for seed in "abc"
]


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def shingles(text):
    words = [word.encode() for word in regex.findall(WORD, text.lower())]
    ngrams = (words[start : start + 5] for start in range(len(words) - 4))
    return [
        reduce(lambda seed, word: xxh64_intdigest(word, seed), ngram, 42)
        for ngram in ngrams
    ]


def find_expected_leaks(texts, config):
    item_frequency = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in set(shingles(item))
    )

    def sum_weights(hashes):
        return sum(
            math.ceil(1000 / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle in hashes
        )

    def compute_simhash(hashes):
        return [
            2 * sum_weights([shingle for shingle in hashes if shingle >> bit & 1])
            > sum_weights(hashes)
            for bit in range(64)
        ]

    def find_matches(text, item_shingles):
        for start in range(len(text)):
            window = set(text[start : start + len(item_shingles)])
            similarity = sum_weights(window & set(item_shingles)) / max(
                sum_weights(window), sum_weights(set(item_shingles))
            )
            if similarity >= config.min_similarity:
                hamming_distance = sum(
                    window_bit != item_bit
                    for window_bit, item_bit in zip(
                        compute_simhash(window), compute_simhash(set(item_shingles))
                    )
                )
                if hamming_distance <= config.radius:
                    yield -similarity, start, hamming_distance

    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(map(shingles, BENCHMARK_ITEMS)):
            if best_match := min(
                find_matches(doc_shingles, item_shingles), default=None
            ):
                yield doc_id, item_id, -best_match[0], *best_match[1:]


def make_perturbed_leaks():
    """Yield benchmark items with words replaced, inserted or removed, embedded in unrelated text."""
    rng = random.Random(5)
    for seed in range(60):
        item_words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(item_words))
            item_words[position : position + rng.randrange(2)] = generate_words(
                rng.randrange(2), seed
            )
        padding = [
            generate_words(rng.choice([0, 3, 20]), (seed, side)) for side in "<>"
        ]
        yield " ".join(padding[0] + item_words[rng.choice([0, 0, 4]) :] + padding[1])


@pytest.mark.parametrize(
    "search, large",
    [
        (LeakSearchConfig(), False),
        (LeakSearchConfig(min_similarity=0.5, radius=9, blocks=10), True),
    ],
    ids=["small plan", "large plan"],
)
def test_find_leaks_matches_brute_force(spark, monkeypatch, search, large):
    if large:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "SLICE_BYTES", 10_000)
    texts = [
        *make_perturbed_leaks(),
        " ".join(BENCHMARK_ITEMS),
        f"{INSTRUCTION} {generate_text(28, 'another question')}",
        generate_text(300, "clean"),
    ]
    expected = list(find_expected_leaks(texts, search))
    assert (
        sum(row[2] < 1 for row in expected) >= 10
        and max(row[0] for row in expected) == 60
    )
    assert_rows(
        find_leaks(
            documents(spark, texts),
            benchmark(spark, list(enumerate(BENCHMARK_ITEMS))),
            search,
        ),
        expected,
    )


def test_edge_case_rows(spark):
    uppercase_item = BENCHMARK_ITEMS[2].upper().replace("SS", "ß").replace(" ", "!! ")
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1]),
        (5, uppercase_item),
        (5, uppercase_item),
        (9, f"{generate_text(100_000, 9)} {BENCHMARK_ITEMS[1]}.\n{BENCHMARK_ITEMS[2]}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    items = [
        (None, None),
        (1, ""),
        (2, "too short"),
        (8, BENCHMARK_ITEMS[1]),
        (8, BENCHMARK_ITEMS[1]),
        (7, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[2]),
    ]
    items = benchmark(spark, items).selectExpr(
        "*", "1 AS doc_id", "2 AS shingles", "3 AS size"
    )
    expected_flagged = [
        (None, True, 1, 1.0, 7),
        (5, True, 1, 1.0, 9),
        (5, True, 1, 1.0, 9),
        (9, True, 2, 1.0, 7),
    ]
    assert_rows(
        flag_contamination(docs_df, items),
        [(row[0], False, 0, 0.0, None) for row in make_edge_case_rows()]
        + expected_flagged,
    )
    assert_rows(
        drop_contaminated(docs_df, items),
        [row + CONFLICTING_COLUMN_NAMES for row in make_edge_case_rows()],
    )


def test_empty_tables(spark):
    assert_rows(
        drop_contaminated(documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])),
        list(enumerate(BENCHMARK_ITEMS)),
    )
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
        ).collect()
        == []
    )
