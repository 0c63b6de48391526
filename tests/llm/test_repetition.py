"""Tests for the suffix-array repetition filter against brute-force and SQL reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql, assert_rows, get_executed_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from watchlake.llm.queries import repetition_filter_results
from watchlake.llm.queries_sql import BASE_REPETITION_MEASURES
from watchlake.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
    build_suffix_array,
)


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_matches_naive_suffix_sort(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for rank in range(1, len(symbols)):
        previous = symbols[suffix_array[rank - 1] :]
        current = symbols[suffix_array[rank] :]
        length = lcp[rank]
        assert (
            previous[:length] == current[:length]
            and previous[: length + 1] != current[: length + 1]
        )


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "bb", "é#"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    expected = [
        (
            doc_id,
            len(find_repeated_ngram_positions(words, 3)),
            sum(
                len(words[position])
                for position in find_repeated_ngram_positions(words, 5)
            ),
            max(
                (n for n in range(1, 40) if find_repeated_ngram_positions(words, n)),
                default=0,
            ),
        )
        for doc_id, words in enumerate(map(str.split, texts))
    ]
    metrics_df = evaluate_repetition(
        documents(spark, texts), RepetitionRules(min_repeat_words=5)
    )
    assert_rows(
        metrics_df.select(
            "doc_id", "n_repeat_words", "covered_chars", "longest_repeat_words"
        ),
        expected,
    )
    assert "Exchange" not in get_executed_plan(metrics_df)


def test_query_matches_reference_sql(spark, data_dir):
    reference_sql = BASE_REPETITION_MEASURES.replace(
        "FROM documents", f"FROM '{data_dir}/documents.parquet'"
    )
    result_df = repetition_filter_results(spark, data_dir)
    assert_matches_sql(result_df.select(result_df.columns[:7]), data_dir, reference_sql)


@pytest.mark.parametrize(
    "passage, filler, kept",
    [(15, 70, True), (16, 70, False), (500, 9000, True), (501, 9000, False)],
    ids=["at the covered limit", "above it", "at the longest limit", "beyond it"],
)
def test_each_threshold_applies_independently(spark, passage, filler, kept):
    unique_words = [f"{i:05}" for i in range(passage + filler)]
    result = evaluate_repetition(
        documents(spark, [" ".join(unique_words + unique_words[:passage])])
    ).first()
    assert (result.base_failed, result.n_repeats, result.kept) == (False, 2, kept)


def test_counts_words_symbols_and_duplicate_lines(spark):
    result = evaluate_repetition(
        documents(spark, ["a <b>\n\n \n \na <b>\na <b>\r\na <b>"])
    ).first()
    assert (
        result.n_words,
        result.word_chars,
        result.n_symbols,
        result.n_dup_lines,
    ) == (8, 16, 8, 2)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "spam " * 200_000),
        (10, generate_text(49, "short")),
    ]
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    word_counts = [0, 0, 0, 0, 70, 80, 80, 60, 80, 150_000, 1, 4, 200_000, 49]
    expected = [
        (doc_id, count, 50 <= count <= 150_000)
        for (doc_id, _), count in zip(rows, word_counts)
    ]
    assert_rows(
        evaluate_repetition(edge_case_df).select("doc_id", "n_words", "kept"), expected
    )
    assert_rows(
        drop_repetitive(edge_case_df),
        [
            row + CONFLICTING_COLUMN_NAMES
            for row, (*_, kept) in zip(rows, expected)
            if kept
        ],
    )
    assert evaluate_repetition(documents(spark, [])).collect() == []
