"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from watchlake.llm.packing import PackingConfig, assemble_sequences, pack_documents
from watchlake.llm.queries import packed_pieces
from watchlake.llm.tokenizing import TOKEN_DTYPE, Encoder, read_tokenizer

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "!",
    "12",
    "é",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
    def assert_same_token_ids(text):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_token_ids()


def get_sequence_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous and fit within `capacity`."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def assert_each_token_once(pieces, rows, tokenize):
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, TOKEN_DTYPE).tolist())
    )
    encoded = [(doc_id, tokenize(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(64, 4, 2), PackingConfig(64, 1, 0), PackingConfig(64, 4, 64)],
    ids=str,
)
def test_each_token_is_packed_exactly_once(spark, ids_of, packing):
    rows = [(doc_id, generate_text(doc_id * 7 % 45, doc_id)) for doc_id in range(300)]
    pieces = pack_documents(
        documents(spark, rows).repartition(5), packing=packing
    ).collect()
    assert_each_token_once(pieces, rows, ids_of)
    assert (
        sum(
            64 - length > packing.max_gap for length in get_sequence_lengths(pieces, 64)
        )
        <= 1
    )
    if packing.max_gap == 64:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= 64
        )


def pack_and_group(spark, token_counts, packing, partitions=1):
    docs_df = documents(spark, [" the" * (count - 1) for count in token_counts])
    docs_df = docs_df.repartitionByRange(partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    doc_ids_by_sequence = defaultdict(list)
    for piece in pack_documents(docs_df, packing=packing).orderBy("doc_id").collect():
        doc_ids_by_sequence[piece.sequence_id].append(piece.doc_id)
    return sorted(doc_ids_by_sequence.values())


def test_packing_uses_best_fit_and_evicts_fullest_bin(spark):
    # Doc 2 goes to the bin with less free space. Doc 3 fits neither bin, so that bin is evicted before doc 4 arrives.
    assert pack_and_group(spark, [5, 7, 2, 6, 1], PackingConfig(10, 2, 10)) == [
        [0],
        [1, 2],
        [3, 4],
    ]


def test_partial_sequences_are_merged_across_partitions(spark):
    assert pack_and_group(
        spark, [7, 4, 3, 6], PackingConfig(10, 2, 0), partitions=4
    ) == [[0, 2], [1, 3]]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    packing = PackingConfig(8, 2, 0)
    for token_count, width in [(12, 4), (13, 8)]:
        pieces_df = pack_documents(
            documents(spark, [" the" * (token_count - 1)]), packing=packing
        )
        shortest = (
            assemble_sequences(pieces_df, packing, pad_id=9).orderBy("n_tokens").first()
        )
        assert (
            np.frombuffer(shortest.ids, TOKEN_DTYPE).tolist()
            == [*[262] * (token_count - 9), 0, 9, 9, 9][:width]
        )


def test_packed_pieces_query_preserves_tokens_with_little_padding(
    spark, data_dir, ids_of
):
    pieces = packed_pieces(spark, data_dir).collect()
    ids = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], TOKEN_DTYPE)
        )
    lengths = get_sequence_lengths(pieces, 1024)
    assert sum(map(len, ids.values())) == sum(lengths) > 0.995 * 1024 * len(lengths)


def test_handles_edge_case_rows(spark, ids_of):
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert_each_token_once(pieces, make_edge_case_rows(), ids_of)
    assert sum(length < 1016 for length in get_sequence_lengths(pieces, 1024)) <= 1
    assert pack_documents(documents(spark, [])).collect() == []
