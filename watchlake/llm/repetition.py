"""Quality filters that detect repeated passages within a document using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from watchlake.llm.joins import get_unique_column_name
from watchlake.llm.texts import apply_text_udf, split_words, make_struct_array
from watchlake.operators.frames import with_column_no_pushdown

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_repeats bigint, covered_chars bigint, longest_repeat_words bigint"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter.

    The base rules require at least `min_words` words, with at most `max_repeat_word_percent` of them in
    repeated trigrams. Repeats of `min_repeat_words` or more may together cover at most `max_covered_fraction`
    of the non-whitespace characters, and no repeat may be longer than `max_longest_repeat_words`.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat_words: int = 500

    def base_failed(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_word_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | is_repetitive

    def kept(self, metrics: Column) -> Column:
        return (
            ~self.base_failed(metrics)
            & (_covered_fraction(metrics) <= self.max_covered_fraction)
            & (metrics["longest_repeat_words"] <= self.max_longest_repeat_words)
        )


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's `doc_id`, repetition metrics, and `base_failed` and `kept` flags, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that occurs
    at least twice in the same text. Occurrences may overlap, and the first occurrence also counts.
    `n_repeats` counts occurrences of at least `min_repeat_words` words not contained in a longer repeat.

    Null and empty texts have all-zero metrics and fail the filter. Texts are never truncated and use
    O(n log n) memory for n words. Rows are evaluated independently, so null ids and duplicate rows are
    preserved. Empty input gives empty output. A metric equal to its threshold passes.
    """
    metrics = col("measures")
    return with_column_no_pushdown(
        documents.select("doc_id", "text"), "measures", _build_metrics_column(rules)
    ).select(
        "doc_id",
        "measures.*",
        _covered_fraction(metrics).alias("covered_fraction"),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `evaluate_repetition` marks as `kept`, preserving all input columns."""
    metrics_col = get_unique_column_name(documents, "measures")
    return (
        with_column_no_pushdown(documents, metrics_col, _build_metrics_column(rules))
        .where(rules.kept(col(metrics_col)))
        .drop(metrics_col)
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    Each prefix doubling step sorts only the suffixes that are still tied (Larsson and Sadakane).
    The step that separates two adjacent suffixes bounds their LCP, and earlier ranks give the exact value.
    """
    size = len(symbols)
    rank = np.full(size + 1, -1)
    lcp = np.zeros(size, np.int64)
    ranks_by_width = {}
    tied_suffixes = np.arange(size)
    sa_indices = np.arange(size)
    keys = symbols
    width = 1
    while len(tied_suffixes):
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[tied_suffixes] = np.maximum.accumulate(sa_indices * is_group_start)
        ranks_by_width[width] = rank.astype(np.int32)
        lcp[sa_indices[~is_group_start]] = width
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied_suffixes = tied_suffixes[is_tied]
        sa_indices = sa_indices[is_tied]
        keys = rank[tied_suffixes] * (size + 1) + rank[tied_suffixes + width]
        width *= 2

    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size]] = np.arange(size)
    inexact_indices = np.flatnonzero(lcp > 1)
    for width, ranks in reversed(ranks_by_width.items()):
        sa_indices = inexact_indices[lcp[inexact_indices] > width]
        lcp[sa_indices] += width * (
            ranks[suffix_array[sa_indices] + lcp[sa_indices]]
            == ranks[suffix_array[sa_indices - 1] + lcp[sa_indices]]
        )
    return suffix_array, lcp


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position (its suffix's innermost LCP interval depth)."""
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def _build_metrics_column(rules: RepetitionRules) -> Column:
    return apply_text_udf(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )


def _covered_fraction(metrics: Column) -> Column:
    return metrics["covered_chars"] / greatest(metrics["word_chars"], lit(1))


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    words = split_words(texts)
    # Give each text a disjoint symbol range, so the batch shares one suffix array and no repeat crosses texts.
    repeat_lengths = find_longest_repeats(
        words.owners * len(words.vocabulary) + words.ids
    )
    positions = np.arange(len(repeat_lengths))
    is_maximal = (repeat_lengths >= min_repeat_words) & (
        np.diff(repeat_lengths, prepend=0) >= 0
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    max_repeat_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeat_lengths, words.owners, repeat_lengths)

    def sum_by_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    def get_coverage_mask(start_mask: np.ndarray) -> np.ndarray:
        return (
            np.maximum.accumulate((positions + repeat_lengths) * start_mask) > positions
        )

    return make_struct_array(
        n_words=sum_by_text(),
        word_chars=sum_by_text(word_lengths),
        n_symbols=sum_by_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
                words.ids
            ]
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=sum_by_text(get_coverage_mask(repeat_lengths >= WINDOW_WORDS)),
        n_repeats=sum_by_text(is_maximal),
        covered_chars=sum_by_text(word_lengths * get_coverage_mask(is_maximal)),
        longest_repeat_words=max_repeat_lengths,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    line_ids = (
        line_lists.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(
        pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy() << 32
        | line_ids
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
