"""Utilities for processing Arrow text batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """A batch's words in order: their `strings`, their `ids` in `vocabulary`, and their source text indices (`owners`)."""

    strings: pa.Array
    ids: np.ndarray
    vocabulary: pa.Array
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_non_empty)
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedTexts(
        words,
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
        text_indices.to_numpy(),
    )


def get_word_positions(text_indices: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its text."""
    counts = np.bincount(text_indices)
    return np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield batches of whole texts, each about `SLICE_BYTES` excluding its first text. Nulls become empty strings."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop].fill_null("")


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `batch_fn` to batches of a text column as an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def process_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(texts)]
        )
        # Spark keeps idle workers alive, so release memory that their allocator would otherwise retain.
        pa.default_memory_pool().release_unused()
        return results

    return process_batches(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences, which Spark allows but Arrow rejects, with U+FFFD."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
