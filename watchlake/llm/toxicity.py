"""Toxicity scoring by compression distance, using a toxic and a non-toxic Zstandard dictionary.

A toxic window (word n-gram) compresses better with the toxic dictionary. Most of a toxic document
is non-toxic text, so dictionaries trained on whole documents differ mainly by noise, which outweighs
the few bytes saved on an insult. The toxic dictionary is therefore trained only on windows that are
discriminative of toxic documents, and the non-toxic (`ordinary`) one on windows from non-toxic documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from watchlake.llm.labelled import (
    calibrate,
    collect_labelled_sample,
    sigmoid,
    deduplicate_sample,
)
from watchlake.llm.texts import (
    apply_text_udf,
    get_word_positions,
    split_words,
    iter_text_batches,
)

# A window counts as toxic if the toxic dictionary saves at least this many bytes; calibration weights the thresholds.
SAVINGS_THRESHOLDS = (2, 3, 4)
# Short and long passage lengths, in windows. Only the densest passage counts, so long texts do not dilute the signal.
PASSAGE_WINDOWS = (100, 1000)

_FOLDS = 3
# Multiple-testing correction: the significance threshold rises to allow at most about this many false positives.
_CHANCE_WINDOWS = 100
_MIN_G_TEST_SCORE = 3.0
_DICTIONARY_BYTES = 128 << 10
# The trainer keeps the segments of `k` bytes that cover the most frequent strings of `d` bytes.
_TRAINER_PARAMS = {"k": 64, "d": 6, "split_point": 1.0}
# Training input repeats each window by its document frequency, capped to leave room for rare windows.
_MOST_SIGHTINGS, _WINDOWS_PER_SAMPLE = 30, 4
# The trainer fails on small inputs, so they are repeated and padded to these minimums.
_LEAST_TRAINING_CHARS, _LEAST_SAMPLES = 20_000, 8
_WINDOW_CACHE_SIZE = 500_000
# Without compressible padding, Zstandard stores a short window uncompressed with either dictionary.
_FRAME = b"\x01 %b " + bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    """The two trained dictionaries, the window size in words, and the calibration weights and bias."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    weights: tuple[float, ...]


class _Windows(NamedTuple):
    """Sliding windows over a batch of texts, one per word, encoded as `ids` into the `distinct` values."""

    ids: np.ndarray
    distinct: pa.Array
    owners: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    window_words: int = 1,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the documents with `labels` (`doc_id`, `label`; 1 is toxic), capped at `max_rows` and `max_bytes`.

    Near-duplicates are removed, and calibration uses out-of-fold features. With no labels every
    score is 0.5; with a single class every score is close to that label.
    """
    sample = deduplicate_sample(
        collect_labelled_sample(documents, labels, max_rows, max_bytes)
    )
    folds = np.arange(len(sample.labels)) % _FOLDS
    windows, counts = _count_texts_per_window(
        sample.texts, 2 * folds + sample.labels, window_words
    )
    features = np.zeros(
        (len(folds), len(PASSAGE_WINDOWS) * len(SAVINGS_THRESHOLDS) + 1)
    )
    for fold in range(_FOLDS):
        scorer = _WindowScorer(
            *_train_dictionaries(windows, *(counts.sum(axis=0) - counts[fold]))
        )
        holdout_batches = iter_text_batches(sample.texts.filter(folds == fold))
        features[folds == fold] = np.vstack(
            [scorer.evidence(texts, window_words) for texts in holdout_batches]
        )
    # Zero out count features with negative weights: an extra toxic window must never lower a score.
    while (weights := calibrate(features, sample.labels))[:-2].min() < 0:
        features[:, weights[:-2].argmin()] = 0
    return ToxicityModel(
        *_train_dictionaries(windows, *counts.sum(axis=0)),
        window_words,
        tuple(weights.tolist()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the calibrated probability that its text is toxic, without a shuffle.

    Every window is scored regardless of text length; case and punctuation are ignored. Null or empty
    text is scored as having no toxic windows. Scores depend only on the text, so identical texts score
    the same. Null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    savings_cache: dict[str, int] = {}

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _WindowScorer(model.toxic, model.ordinary, savings_cache).evidence(
            texts, model.window_words
        )
        return pa.array(
            sigmoid((features * model.weights[:-1]).sum(axis=1) + model.weights[-1])
        )

    return documents.select(
        "doc_id", apply_text_udf(score_batch, "double").alias("score")
    )


def train_dictionary(windows: np.ndarray, doc_freqs: np.ndarray) -> bytes:
    """Train a Zstandard dictionary from windows and their document frequencies."""
    corpus = (
        np.repeat(windows, np.minimum(doc_freqs, _MOST_SIGHTINGS))
        if doc_freqs.any()
        else np.array([""], object)
    )
    repeats = math.ceil(_LEAST_TRAINING_CHARS / (sum(map(len, corpus)) + len(corpus)))
    corpus = np.random.default_rng(0).permutation(np.tile(corpus, repeats))
    samples = [
        f" {' '.join(batch)} ".encode()
        for batch in batched(corpus, _WINDOWS_PER_SAMPLE)
    ]
    samples += [b" "] * (_LEAST_SAMPLES - len(samples))
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, **_TRAINER_PARAMS
    ).as_bytes()


def compute_compressed_lengths(windows: list[str], dictionary: bytes) -> np.ndarray:
    """Return the size in bytes of each window when compressed individually with `dictionary`.

    The dictionary's entropy tables are ignored so that text unseen in both classes is not biased towards either.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=4,
    )
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    ).compress
    return np.array(
        [len(compress(_FRAME % window.encode())) for window in windows], np.int64
    )


class _WindowScorer:
    """Compares compressed sizes under both dictionaries, caching the result for each distinct window."""

    def __init__(
        self, toxic: bytes, ordinary: bytes, savings_cache: dict[str, int] | None = None
    ) -> None:
        self._toxic, self._ordinary = toxic, ordinary
        self._remembered = {} if savings_cache is None else savings_cache

    def savings(self, windows: list[str]) -> np.ndarray:
        if len(self._remembered) > _WINDOW_CACHE_SIZE:
            self._remembered.clear()
        uncached = [window for window in windows if window not in self._remembered]
        savings = compute_compressed_lengths(
            uncached, self._ordinary
        ) - compute_compressed_lengths(uncached, self._toxic)
        self._remembered.update(zip(uncached, savings.tolist()))
        return np.fromiter(
            map(self._remembered.__getitem__, windows), np.int64, len(windows)
        )

    def evidence(self, texts: pa.Array, window_words: int) -> np.ndarray:
        """Return log features per text: peak toxic window counts by threshold and passage length, then capped length."""
        windows = _extract_windows(texts, window_words)
        savings = self.savings(windows.distinct.to_pylist())[windows.ids]
        lengths = np.bincount(windows.owners, minlength=len(texts))
        packed_positions = windows.owners << 32 | get_word_positions(windows.owners)
        columns = []
        for threshold, passage_length in product(SAVINGS_THRESHOLDS, PASSAGE_WINDOWS):
            hits = packed_positions[savings >= threshold]
            max_counts = np.zeros(len(texts))
            np.maximum.at(
                max_counts,
                hits >> 32,
                np.searchsorted(hits, hits + passage_length) - np.arange(len(hits)),
            )
            columns.append(max_counts)
        return np.log1p(
            np.column_stack(
                [
                    *columns,
                    np.minimum(lengths, max(PASSAGE_WINDOWS)) / min(PASSAGE_WINDOWS),
                ]
            )
        )


def _extract_windows(texts: pa.Array, window_words: int) -> _Windows:
    words = split_words(texts)
    normalized = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+", " "
        )
    )
    if window_words == 1:
        encoded = normalized.dictionary_encode()
        return _Windows(
            encoded.indices.to_numpy()[words.ids], encoded.dictionary, words.owners
        )
    remaining = np.bincount(words.owners)[words.owners] - get_word_positions(
        words.owners
    )
    shifted_ids = (
        pa.array(np.roll(words.ids, -offset), mask=remaining <= offset)
        for offset in range(window_words)
    )
    shifted_words = map(normalized.take, shifted_ids)
    separator = pa.scalar(" ", normalized.type)
    encoded = pc.binary_join_element_wise(
        *shifted_words, separator, null_handling="skip"
    ).dictionary_encode()
    return _Windows(encoded.indices.to_numpy(), encoded.dictionary, words.owners)


def _count_texts_per_window(
    texts: pa.Array, groups: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows and their document frequencies by fold and label."""
    vocab: dict[str, int] = {}
    bin_indices, batch_offset = [], 0
    for batch in iter_text_batches(texts):
        windows = _extract_windows(batch, window_words)
        vocab_ids = np.array(
            [
                vocab.setdefault(window, len(vocab))
                for window in windows.distinct.to_pylist()
            ],
            np.int64,
        )
        pairs = pc.unique(windows.owners << 32 | windows.ids).to_numpy()
        bin_indices.append(
            vocab_ids[pairs & 0xFFFFFFFF] * 2 * _FOLDS
            + groups[batch_offset + (pairs >> 32)]
        )
        batch_offset += len(batch)
    counts = np.bincount(np.concatenate(bin_indices), minlength=len(vocab) * 2 * _FOLDS)
    return np.array(list(vocab), object), counts.reshape(-1, _FOLDS, 2).transpose(
        1, 2, 0
    )


def _train_dictionaries(
    windows: np.ndarray, nontoxic_freqs: np.ndarray, toxic_freqs: np.ndarray
) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries from each window's per-class document frequencies."""
    is_toxic = _is_significantly_toxic(nontoxic_freqs, toxic_freqs)
    return train_dictionary(windows, toxic_freqs * is_toxic), train_dictionary(
        windows, nontoxic_freqs * ~is_toxic
    )


def _is_significantly_toxic(
    nontoxic_freqs: np.ndarray, toxic_freqs: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that occur mostly in toxic texts and pass a G-test for significance."""
    total_freqs = np.maximum(toxic_freqs + nontoxic_freqs, 1)
    base_rate = (toxic_freqs.sum() + 1) / (toxic_freqs.sum() + nontoxic_freqs.sum() + 2)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total_freqs * share))
        for count, share in ((toxic_freqs, base_rate), (nontoxic_freqs, 1 - base_rate))
    )
    threshold = max(
        _MIN_G_TEST_SCORE, np.log1p(np.count_nonzero(toxic_freqs) / _CHANCE_WINDOWS)
    )
    return (toxic_freqs >= total_freqs * (1 + base_rate) / 2) & (
        log_likelihood_ratio >= threshold
    )
