"""Training and calibration of the classifier for candidate PII spans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    greatest,
    inline,
    least,
    lit,
    transform,
    xxhash64,
)

from watchlake.llm.labelled import calibrate, sigmoid
from watchlake.llm.pii.boosting import fit_trees, predict, to_sql
from watchlake.llm.pii.candidates import PII_KINDS, describe, generate_candidates
from watchlake.llm.pii.examples import generate_synthetic_examples

# One in this many texts is held out from training for calibration.
_CALIBRATION_STRIDE = 4
_REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for the calibrated probability that `candidate` is PII, and a decision threshold per kind."""

    chance_sql: str
    thresholds: tuple[float, ...]


def fit_span_model(
    annotated_df: DataFrame,
    max_candidates: int = 100_000,
    min_precision: float = 0.95,
    num_trees: int = 60,
    depth: int = 5,
) -> SpanModel:
    """Fit a model on texts with ground-truth `spans` (`kind`, `start`, `end`; null if there are none).

    Up to `max_candidates` candidates are sampled by hash. A candidate is positive if its intersection over
    union with a ground-truth span of the same kind is at least 0.9. Each kind's threshold is the lowest value
    of at least 0.5 that achieves `min_precision` on the calibration set. A kind with no such threshold, for
    instance because it has no examples, relies on its validator alone.
    """
    candidates_df = annotated_df.select(
        "spans",
        xxhash64("text").alias("order"),
        inline(transform(generate_candidates(col("text")), describe)),
    )
    labelled_df = candidates_df.select(
        "order", "start", "end", "kind", "features", _is_true_span().alias("label")
    )
    rows = labelled_df.orderBy(*labelled_df.columns).limit(max_candidates).collect()
    if not rows:
        return SpanModel("0D", (_REJECT_ALL_THRESHOLD,) * len(PII_KINDS))
    text_hashes, _, _, kinds, features, labels = map(np.array, zip(*rows))

    is_holdout = text_hashes % _CALIBRATION_STRIDE == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout], num_trees, depth)
    margins = sum(predict(tree, features[is_holdout]) for tree in trees)
    slope, bias = calibrate(margins, labels[is_holdout]).tolist()
    probabilities = sigmoid(slope * margins + bias)
    kind_masks = (kinds[is_holdout] == kind for kind in range(len(PII_KINDS)))
    thresholds = tuple(
        _select_threshold(probabilities[mask], labels[is_holdout][mask], min_precision)
        for mask in kind_masks
    )
    margin_sql = " + ".join(to_sql(tree, "candidate.features") for tree in trees)
    return SpanModel(
        f"1D / (1D + exp(-({slope!r}D * ({margin_sql}) + {bias!r}D)))", thresholds
    )


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on the synthetic examples, fitting it once per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def _is_true_span() -> Column:
    def matches_candidate(span: Column) -> Column:
        intersection = least(span["end"], "end") - greatest(span["start"], "start")
        union = greatest(span["end"], "end") - least(span["start"], "start")
        return (span["kind"] == lit(list(PII_KINDS))[col("kind")]) & (
            intersection >= 0.9 * union
        )

    return coalesce(exists("spans", matches_candidate), lit(False)).cast("int")


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return _REJECT_ALL_THRESHOLD
