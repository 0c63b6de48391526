"""Shared utilities for trainable operators: size-limited sampling of labelled texts and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from xxhash import xxh64_intdigest

from watchlake.llm.texts import (
    get_word_positions,
    split_words,
    iter_text_batches,
    sanitize_utf8,
)
from watchlake.scratch import drop_temp_tables, materialize

# Maximum fraction of the sample's byte limit that a single text may use.
_MAX_TEXT_FRACTION = 0.05
_SHINGLE_WORDS = 5
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Pack the text index into the low bits of each shingle hash, so a single sort finds the shingle's first occurrence.
_TEXT_INDEX_BITS = 24


class LabelledSample(NamedTuple):
    """Distinct texts and their binary (0 or 1) labels, in a deterministic order that depends only on the texts."""

    texts: pa.Array
    labels: np.ndarray


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a hash-based sample of full texts with `labels` (`doc_id`, `label`), up to `max_rows` and `max_bytes`.

    Null IDs and labels other than 0 and 1 are ignored. Texts are deduplicated so that words in a frequently
    repeated text do not appear predictive of its label. Each text gets its majority label, or 1 on a tie.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).select("doc_id", "label")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    text = coalesce(sanitize_utf8("text"), lit("")).alias("text")
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(text, "label")
    )
    texts = texts.where(octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
    deduplicated = texts.groupBy("text").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )
    sampling_cols = {"order": xxhash64("text"), "size": octet_length("text")}
    deduplicated = materialize(deduplicated.withColumns(sampling_cols), "sample")

    cumulative_sizes = deduplicated.select(
        "order", F.sum("size").over(Window.orderBy("order")).alias("total")
    )
    [cutoff_hash] = (
        cumulative_sizes.where(col("total") <= max_bytes).agg(F.max("order")).first()
    )
    table = (
        deduplicated.where(col("order") <= lit(cutoff_hash)).toArrow().sort_by("order")
    )
    drop_temp_tables(deduplicated)
    return LabelledSample(table["text"].combine_chunks(), table["label"].to_numpy())


def deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Remove near-duplicates: texts where more than half of the distinct shingles occur in earlier texts.

    Otherwise rare words in a heavily duplicated text would appear predictive of its label and leak across folds.
    """
    keys, n_texts = [], 0
    for batch in iter_text_batches(sample.texts):
        words = split_words(batch)
        hashes = np.fromiter(
            map(xxh64_intdigest, words.vocabulary.cast(pa.large_binary()).to_pylist()),
            np.uint64,
        )
        shingles = np.zeros(len(words.ids), np.uint64)
        for offset in range(_SHINGLE_WORDS):
            shingles = shingles * _HASH_MULTIPLIER + np.roll(hashes[words.ids], offset)
        packed_keys = shingles >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS | (
            n_texts + words.owners
        ).astype(np.uint64)
        keys.append(
            pc.unique(
                packed_keys[get_word_positions(words.owners) >= _SHINGLE_WORDS - 1]
            ).to_numpy()
        )
        n_texts += len(batch)
    keys = np.sort(np.concatenate(keys))
    text_indices = (keys % (1 << _TEXT_INDEX_BITS)).astype(np.int32)
    duplicate_counts = np.bincount(
        text_indices[1:][(keys[1:] ^ keys[:-1]) >> _TEXT_INDEX_BITS == 0],
        minlength=n_texts,
    )
    keep_mask = 2 * duplicate_counts <= np.bincount(text_indices, minlength=n_texts)
    return LabelledSample(sample.texts.filter(keep_mask), sample.labels[keep_mask])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to map rows of `scores` to probabilities. Returns the logistic weights followed by the bias.

    Platt's smoothed targets keep the weights finite when the classes are linearly separable. The scores
    get zero weight unless both classes are present.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scores = np.column_stack([scores]) * bool(n_positive and n_negative)
    means = scores.sum(axis=0) / max(1, len(labels))
    features = np.column_stack([scores - means, np.ones(len(labels))])
    weights = np.zeros(features.shape[1])
    l2_penalty = 1e-2

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * coefs @ coefs / 2

    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + l2_penalty * weights
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return np.append(weights[:-1], weights[-1] - weights[:-1] @ means)
