"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative ones (Pasternack and Roth), with weights learned from labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, size, struct, xxhash64

from watchlake.llm.markup import TokenKind, get_block_texts, tokenize
from watchlake.llm.texts import apply_text_udf
from watchlake.operators.frames import with_column_no_pushdown

BLOCK_SEPARATOR = "\n\n"

# Indexed by `TokenKind`, relative to a plain word. A kind with no training errors keeps its initial weight.
INITIAL_WEIGHTS = (
    1.0,
    3.0,
    0.2,
    -0.01,
    -0.4,
    -0.05,
    -0.15,
    -0.1,
    -0.2,
    -1.0,
    -0.5,
    -100.0,
    -1000.0,
)

_MIN_WEIGHT = 1e-3
_EPOCHS = 4
_MAX_STEP_SIZE = 10.0
# Train on each page with all hints, without boilerplate hints, and with neither boilerplate nor article hints.
_HINT_VARIANTS = ((True, True), (False, True), (False, False))


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = INITIAL_WEIGHTS
) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`. Requires no shuffle.

    The text consists of every block overlapping the highest-scoring region, in order, with boilerplate
    removed. Ties go to the first region. Null or empty HTML and pages with no words outside boilerplate
    yield an empty string. Pages are parsed in full and in linear time, even if deeply nested or malformed.
    Rows are processed independently: duplicates and other columns are preserved, and empty input
    returns an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def label_by_markup(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Derive weak labels for `fit_weights` from semantic HTML tags, for use when no manual labels exist.

    Samples about `max_pages` pages by `page_id` hash. Pages with exactly one innermost `article`
    or `main` element are returned with that element's text as `main_text`.
    """

    def label_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html) for html in html_batch.to_pylist()],
            pa.string(),
        )

    sampled = pages.where(
        pmod(xxhash64("page_id"), lit(max(1, pages.count()))) < max_pages
    ).select("html")
    return with_column_no_pushdown(
        sampled, "main_text", apply_text_udf(label_batch, "string", "html")
    ).where(col("main_text") != "")


def fit_weights(
    labelled_pages: DataFrame, max_pages: int = 1_000, max_page_tokens: int = 5_000
) -> tuple[float, ...]:
    """Fit one weight per `TokenKind` on pages with `html` and a `main_text` label in `extract_main_text` format.

    Samples by hash up to `max_pages` pages of at most `max_page_tokens` tokens, skipping pages that do not
    contain their label's blocks. When the predicted region differs from the labelled one, the weights get
    the smallest update that favours the label (passive-aggressive learning), with their signs preserved.
    """

    def build_examples(batch: pa.Array) -> pa.Array:
        pairs = (
            (row["html"].as_py() or "", row["main_text"].as_py() or "") for row in batch
        )
        examples = [
            list(_build_training_examples(html, label, max_page_tokens))
            for html, label in pairs
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.int32())))

    variants = arrow_udf(build_examples, "array<array<int>>")(
        struct("html", "main_text")
    )
    features = with_column_no_pushdown(
        labelled_pages.select("html", "main_text"), "views", variants
    ).select("views")
    sample = (
        features.where(size("views") > 0)
        .orderBy(xxhash64("views"))
        .limit(max_pages)
        .toArrow()
    )
    pages = [
        [variant.values.to_numpy().reshape(3, -1) for variant in page.values]
        for page in sample["views"]
    ]
    return learn_weights(pages)


def learn_weights(pages: list[list[np.ndarray]]) -> tuple[float, ...]:
    """Learn weights from each page's examples, given in `_HINT_VARIANTS` order (all hints first).

    Variants with hints removed train only the container boundary penalties, needed for pages that lack hints.
    """
    weights = np.array(INITIAL_WEIGHTS)
    weights = _train_averaged_weights(
        weights,
        [variant for page in pages for variant in page[1:]],
        [TokenKind.CONTAINER, TokenKind.STORY],
    )
    # Keep the plain-word weight fixed, since it sets the scale for the others.
    return tuple(
        _train_averaged_weights(
            weights, [page[0] for page in pages], [*TokenKind][1:]
        ).tolist()
    )


def main_text(html: str, weights: Sequence[float] = INITIAL_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize(html)
    block_ids = {
        token.block
        for token in tokens[
            find_best_region(weights[token.kind] * token.count for token in tokens)
        ]
    }
    return BLOCK_SEPARATOR.join(
        get_block_texts(
            [token for token in tokens if token.block in block_ids]
        ).values()
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray (Kadane's algorithm) as a slice, empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = stop, 0.0
        elif current_sum > best_sum:
            best_region = slice(start, stop)
            best_sum = current_sum
    return best_region


def _train_averaged_weights(
    weights: np.ndarray, examples: list[np.ndarray], trainable_kinds: list[TokenKind]
) -> np.ndarray:
    """Train on `examples` for `_EPOCHS` epochs and return the weights averaged over the second half of the steps."""
    history = [weights]
    signs = np.sign(weights)
    trainable_mask = np.isin([*TokenKind], trainable_kinds)
    for kinds, counts, label_mask in examples * _EPOCHS:
        predicted_mask = np.zeros(len(kinds), int)
        predicted_mask[find_best_region((weights[kinds] * counts).tolist())] = 1
        feature_diff = np.bincount(
            kinds, (label_mask - predicted_mask) * counts, len(weights)
        )
        if (direction := feature_diff * trainable_mask).any():
            step_size = min(
                _MAX_STEP_SIZE, (1 - weights @ feature_diff) / (direction @ direction)
            )
            weights = signs * np.maximum(
                signs * (weights + step_size * direction), _MIN_WEIGHT
            )
        history.append(weights)
    return np.mean(history[len(history) // 2 :], axis=0)


def _extract_article_text(html: str) -> str:
    tokens = tokenize(html)
    boundaries = [
        index for index, token in enumerate(tokens) if token.kind == TokenKind.ARTICLE
    ]
    innermost = [
        tokens[start:end]
        for start, end in pairwise(boundaries)
        if tokens[start].opens and not tokens[end].opens
    ]
    return (
        BLOCK_SEPARATOR.join(get_block_texts(innermost[0]).values())
        if len(innermost) == 1
        else ""
    )


def _build_training_examples(
    html: str, label: str, max_tokens: int
) -> Iterator[list[int]]:
    """Yield one flat list per hint variant: token kinds, then token counts, then the labelled-region mask."""
    for hints in _HINT_VARIANTS:
        tokens = tokenize(html, *hints)
        labelled_blocks = _find_labelled_blocks(
            get_block_texts(tokens), label.split(BLOCK_SEPARATOR)
        )
        tokens = [token for token in tokens if token.count]
        label_indices = [
            index
            for index, token in enumerate(tokens)
            if token.block in labelled_blocks
        ]
        if not label_indices or len(tokens) > max_tokens:
            return
        label_mask = [
            int(label_indices[0] <= index <= label_indices[-1])
            for index in range(len(tokens))
        ]
        yield [
            *(int(token.kind) for token in tokens),
            *(token.count for token in tokens),
            *label_mask,
        ]


def _find_labelled_blocks(blocks: dict[int, str], label_texts: list[str]) -> set[int]:
    """Return the block IDs of the first complete subsequence match of `label_texts`, narrowed to its shortest span."""

    def match_in_order(
        candidates: Iterator[int], texts: Iterable[str]
    ) -> list[int | None]:
        return [
            next((block for block in candidates if blocks[block] == text), None)
            for text in texts
        ]

    last_block = match_in_order(iter(blocks), label_texts)[-1]
    if last_block is None:
        return set()
    return set(
        match_in_order(
            (block for block in reversed(blocks) if block <= last_block),
            reversed(label_texts),
        )
    )
