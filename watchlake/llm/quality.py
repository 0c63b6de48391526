"""Document quality classifier that learns passage-level attention from document-level labels.

Uses multiple-instance learning with gated attention (Ilse, Tomczak and Welling). Each passage is
encoded, the encodings are attention-pooled per document, and the pooled vector is scored.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from watchlake.llm.labelled import collect_labelled_sample, sigmoid
from watchlake.llm.texts import (
    apply_text_udf,
    get_word_positions,
    split_words,
    make_struct_array,
    iter_text_batches,
)

PASSAGE_WORDS = 64

_WORD_BUCKETS = 128
_LENGTH_BUCKETS = 16
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 1200
_BATCH_DOCUMENTS = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02


class QualityModel(NamedTuple):
    """Parameters of the passage encoder, the gated attention layer and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray


class PassageBags(NamedTuple):
    """Passage `features` in document order, with each document's passage count (at least one) in `sizes`."""

    features: np.ndarray
    sizes: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, np.cumsum(self.sizes) - self.sizes)

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=0)


class ForwardPassOutput(NamedTuple):
    """Forward pass activations. `pooled` and `scores` are per document; the other fields are per passage."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train the model on a sample of whole labelled documents, capped at `max_rows` and `max_bytes`.

    `labels` has columns `doc_id` and `label`, where 1 means high quality. With no labels the model
    always scores 0.5, and with a single class every score is close to that label.
    """
    sample = collect_labelled_sample(documents, labels, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    model = initialize_model(rng)
    if not len(sample.labels):
        return model
    doc_features = []
    for texts in iter_text_batches(sample.texts):
        bags = extract_passage_features(texts)
        doc_features += np.split(bags.features, np.cumsum(bags.sizes)[:-1])

    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(doc_features), size=_BATCH_DOCUMENTS)
        bags = PassageBags(
            np.vstack([doc_features[i] for i in batch]),
            np.array([len(doc_features[i]) for i in batch]),
        )
        # AdamW with linear learning rate decay to zero.
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        for param, grad, m, v in zip(
            model,
            compute_gradients(model, bags, sample.labels[batch]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-4)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document with its probability of being high quality, without a shuffle.

    Returns `doc_id`, `score`, `n_passages`, `top_passage` (the zero-based index of the passage with the
    highest attention weight; the first on a tie) and that passage's `top_weight`.

    Texts are never truncated. A text that is null or has no words counts as one empty passage. Scores
    depend only on the text, so null ids and duplicate rows are preserved. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        output = read(model, bags)
        top_weight = bags.reduce(np.maximum, output.weights)
        positions = get_word_positions(bags.spread(np.arange(len(texts))))
        top_passage = bags.reduce(
            np.minimum,
            np.where(
                output.weights == bags.spread(top_weight), positions, len(positions)
            ),
        )
        # Round away floating-point noise that varies with the batch size.
        score = output.scores.round(9)
        return make_struct_array(
            score=score,
            n_passages=bags.sizes,
            top_passage=top_passage,
            top_weight=top_weight.round(9),
        )

    result = apply_text_udf(
        score_batch,
        "score double, n_passages bigint, top_passage bigint, top_weight double",
    )
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text into evenly sized passages of up to `PASSAGE_WORDS` words and compute their features.

    The features are square roots of the relative frequencies of byte values, hashed words, word lengths, and
    words that repeat the previous word, an earlier word in the passage, or an earlier trigram in the document.
    """
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    bag_sizes = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    positions = get_word_positions(words.owners)
    passage_ids = (np.cumsum(bag_sizes) - bag_sizes)[
        words.owners
    ] + positions * bag_sizes[words.owners] // word_counts[words.owners]

    def sqrt_frequencies(
        row_indices: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * n_buckets + buckets, minlength=bag_sizes.sum() * n_buckets
        ).reshape(-1, n_buckets)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    def lag_ids(offset: int) -> np.ndarray:
        return np.where(positions >= offset, np.roll(words.ids, offset) + 1, 0)

    lengths = pc.binary_length(words.strings).to_numpy()
    word_bytes = np.frombuffer(
        words.strings.buffers()[2] or b"", np.uint8, lengths.sum()
    )
    hashes = np.fromiter(
        map(
            zlib.crc32,
            pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist(),
        ),
        np.int64,
    )
    ngram_ids = words.owners
    for offset in range(3):
        ngram_ids = _factorize(ngram_ids << 32 | lag_ids(offset))
    repeat_masks = (
        lag_ids(0) == lag_ids(1),
        _is_duplicate(_factorize(passage_ids << 32 | words.ids)),
        _is_duplicate(ngram_ids),
    )
    features = [
        sqrt_frequencies(np.repeat(passage_ids, lengths), word_bytes, 256),
        sqrt_frequencies(passage_ids, hashes[words.ids] % _WORD_BUCKETS, _WORD_BUCKETS),
        sqrt_frequencies(
            passage_ids, np.minimum(lengths, _LENGTH_BUCKETS) - 1, _LENGTH_BUCKETS
        ),
        *(sqrt_frequencies(passage_ids, mask, 2) for mask in repeat_masks),
    ]
    return PassageBags(np.hstack(features), bag_sizes)


def initialize_model(rng: np.random.Generator) -> QualityModel:
    """Create a model with random encoder and attention weights and a zero output layer, so every score is 0.5."""
    n_features = extract_passage_features(pa.array([""])).features.shape[1]
    return QualityModel(
        encoder=rng.normal(0, 0.3, (n_features, _ENCODING_SIZE)),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        content=rng.normal(0, _ENCODING_SIZE**-0.5, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        gate=rng.normal(0, _ENCODING_SIZE**-0.5, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        attention=rng.normal(0, _ATTENTION_SIZE**-0.5, _ATTENTION_SIZE),
        scorer=np.zeros(_ENCODING_SIZE),
        scorer_bias=np.zeros(1),
    )


def read(model: QualityModel, bags: PassageBags) -> ForwardPassOutput:
    """Run the forward pass: encode the passages, apply attention pooling and score each document."""
    encodings = np.tanh(bags.features @ model.encoder + model.encoder_bias)
    contents = np.tanh(encodings @ model.content)
    gates = sigmoid(encodings @ model.gate)
    attention_logits = (contents * gates) @ model.attention
    weights = np.exp(
        attention_logits - bags.spread(bags.reduce(np.maximum, attention_logits))
    )
    weights /= bags.spread(bags.reduce(np.add, weights))
    pooled = bags.reduce(np.add, weights[:, None] * encodings)
    return ForwardPassOutput(
        encodings,
        contents,
        gates,
        weights,
        pooled,
        sigmoid(pooled @ model.scorer + model.scorer_bias),
    )


def compute_gradients(
    model: QualityModel, bags: PassageBags, labels: np.ndarray
) -> QualityModel:
    """Compute the gradient of the mean cross-entropy loss with respect to each model parameter."""
    encodings, contents, gates, weights, pooled, scores = read(model, bags)
    d_logits = (scores - labels) / len(labels)
    weighted_grad = weights * bags.spread(d_logits)
    d_attention_logits = weighted_grad * (
        (encodings - bags.spread(pooled)) @ model.scorer
    )
    d_product = np.outer(d_attention_logits, model.attention)
    d_content = d_product * gates * (1 - contents**2)
    d_gate = d_product * contents * gates * (1 - gates)
    d_encodings = (
        np.outer(weighted_grad, model.scorer)
        + d_content @ model.content.T
        + d_gate @ model.gate.T
    )
    d_preactivation = d_encodings * (1 - encodings**2)
    return QualityModel(
        encoder=bags.features.T @ d_preactivation,
        encoder_bias=d_preactivation.sum(axis=0),
        content=encodings.T @ d_content,
        gate=encodings.T @ d_gate,
        attention=(contents * gates).T @ d_attention_logits,
        scorer=pooled.T @ d_logits,
        scorer_bias=d_logits.sum(keepdims=True),
    )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
