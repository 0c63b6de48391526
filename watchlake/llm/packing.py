"""Online bin packing of tokenized documents into training sequences, using bounded memory."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from watchlake.llm.texts import sanitize_utf8
from watchlake.llm.tokenizing import TOKEN_DTYPE, Encoder, read_tokenizer
from watchlake.scratch import materialize_measured

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_MERGE = 1024
# A sequence id is a partition or merge group id followed by a counter; merge groups use the upper half of the range.
_COUNTER_BITS = 32
_FIRST_MERGE_ID = 1 << 30


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A sequence holds up to `capacity` tokens, and `end_id` is appended to each document.

    Each task keeps up to `open_windows` sequences open. A window with more than `max_gap` free slots is filled
    by splitting a document before it is emitted; `max_gap=capacity` never splits a document that fits in a sequence.
    """

    capacity: int = 1024
    open_windows: int = 128
    max_gap: int = 8
    end_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_gap not negative"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Append as much of `piece` as fits and return the remainder."""
        num_tokens = min(self.free, len(piece.ids))
        self.pieces.append(piece._replace(ids=piece.ids[:num_tokens].copy()))
        self.free -= num_tokens
        return piece._replace(
            start=piece.start + num_tokens, ids=piece.ids[num_tokens:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token belongs to exactly one piece.

    A piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens`, `sequence_id`,
    `offset` within that sequence, and `ids` encoded as little-endian 32-bit integers. Each partition packs
    its documents in input order. Only its leftover, underfilled windows are shuffled and merged in groups
    of bounded size. Sequence assignment depends on the partitioning, so the first pass is materialized to
    keep the result stable if an executor is lost.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Ties between windows go to the one
    that has waited longest. Empty input produces empty output.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _BestFitPacker(packing)
        encoder = Encoder(tokenizer.value)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        yield from _rows(
            packer.place(_tokenize_documents(batches, encoder, packing.end_id)),
            sequence_ids,
        )
        yield from _rows(packer.open, sequence_ids, leftover=True)

    def merge_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence_ids = count(_FIRST_MERGE_ID + key[0].as_py() << _COUNTER_BITS)
        return pa.Table.from_batches(
            _rows(_repack_leftovers(table, packing), sequence_ids), _PIECE_SCHEMA
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    is_leftover = col("leftover")
    texts_df = documents.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    packed_df = texts_df.mapInArrow(pack_partition, schema)
    packed_df, metrics = materialize_measured(
        packed_df, "pieces", windows=count_if(is_leftover & (col("offset") == 0))
    )
    group_key = pmod(
        xxhash64("sequence_id"),
        lit(max(1, math.ceil(metrics["windows"] / _WINDOWS_PER_MERGE))),
    )
    merged_df = (
        packed_df.where(is_leftover)
        .withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(merge_group, schema)
    )
    return packed_df.where(~is_leftover).unionByName(merged_df).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output per sequence into `n_tokens`, `piece_lengths` (for attention masks) and `ids`.

    The ids are padded to capacity unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(packing.capacity)
        * TOKEN_DTYPE.itemsize
    )
    padded_ids = rpad(
        token_ids, num_bytes.cast("int"), lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    )
    lengths = col("pieces.length").alias("piece_lengths")
    return sequences_df.select(
        "sequence_id", "n_tokens", lengths, padded_ids.alias("ids")
    )


class _BestFitPacker:
    """Best-fit bin packer with a bounded number of open windows, sorted by ascending free space."""

    def __init__(self, packing: PackingConfig) -> None:
        self.packing = packing
        self.open: list[_Window] = []

    def place(self, pieces: Iterable[_Piece]) -> Iterator[_Window]:
        """Pack all pieces and yield completed windows. Windows with too much free space stay open."""
        for piece in pieces:
            while len(piece.ids):
                best_index = bisect_left(
                    self.open, len(piece.ids), key=attrgetter("free")
                )
                if best_index < len(self.open):
                    window = self.open.pop(best_index)
                elif (
                    len(self.open) < self.packing.open_windows
                    or len(piece.ids) >= self.packing.capacity
                ):
                    window = _Window(self.packing.capacity)
                elif (window := self.open.pop(0)).free <= self.packing.max_gap:
                    yield window
                    continue
                piece = window.fill(piece)
                if window.free:
                    insort(self.open, window, key=attrgetter("free"))
                else:
                    yield window
        # Keep windows that are at most half full open: they may still merge with a whole window from another partition.
        while self.open and self.open[0].free <= min(
            self.packing.max_gap, (self.packing.capacity - 1) // 2
        ):
            yield self.open.pop(0)


def _repack_leftovers(table: pa.Table, packing: PackingConfig) -> Iterator[_Window]:
    """Repack leftover pieces using best-fit decreasing, then merge the windows that are still underfilled."""
    table = table.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    packer = _BestFitPacker(packing)
    final_packer = _BestFitPacker(replace(packing, open_windows=1))
    yield from packer.place(
        _Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["ids"], TOKEN_DTYPE),
        )
        for row in table.to_pylist()
    )
    yield from final_packer.place(
        piece for window in packer.open for piece in window.pieces
    )
    yield from final_packer.open


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            token_ids = np.append(
                encoder.encode(text.as_py() or ""), np.array(end_id, TOKEN_DTYPE)
            )
            yield _Piece(doc_id, 0, len(token_ids), token_ids)


def _rows(
    windows: Iterable[_Window], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for doc_id, start, doc_tokens, tokens in window.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(tokens),
                        doc_tokens,
                        sequence_id,
                        offset,
                        tokens.tobytes(),
                        leftover,
                    )
                )
                offset += len(tokens)
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
