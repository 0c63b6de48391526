"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows, get_executed_plan, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.samples import make_df
from watchlake.llm import joins
from watchlake.llm.queries import near_duplicates
from watchlake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from watchlake.operators import components


def compute_expected_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def compute_expected_groups(rows):
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (doc_id, value, group_id)
        for (doc_id, _), value, group_id in zip(rows, fingerprints, group_ids)
    ]


def make_near_duplicate_chains():
    """Yield texts that each differ from the previous one by one word, forming chains of near-duplicates."""
    words = generate_words(600, "base")
    rng = random.Random(2)
    for i in range(120):
        words[rng.randrange(600)] = f"Edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("large", [False, True], ids=["small plan", "large plan"])
def test_groups_match_brute_force(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    texts = [
        *make_near_duplicate_chains(),
        *[generate_text(30, "hot")] * 100,
        *(generate_text(30, seed) for seed in range(80)),
        "A b",
        "a\tB",
    ]
    rows = list(zip(random.Random(3).sample(range(-50, 1000), len(texts)), texts))
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in compute_expected_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 30
    config = SimHashConfig(cell_limit=16 if large else 1024)
    assert_rows(find_near_duplicate_groups(documents(spark, rows), config), expected)
    assert_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        list({row[2:] for row in expected}),
    )


@pytest.mark.parametrize("distance, limit", [(0, 4), (2, 24), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_edges(spark, distance, limit):
    rng = random.Random(4)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 7), rng.randrange(5)))
        for _ in range(400)
    }
    df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    edges = {
        frozenset(pair)
        for pair in rows_of(
            find_near_duplicate_edges(
                df, SimHashConfig(max_distance=distance, cell_limit=limit)
            )
        )
    }
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert edges == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_spanning_edges_connect_dense_cluster_without_all_pairs(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    edges_df = find_near_duplicate_edges(cluster_df, spanning=True)
    assert (
        edges_df.count() < 3 * 1024 < find_near_duplicate_edges(cluster_df).count() / 10
    )
    assert_rows(
        components.connected_components(edges_df)
        .groupBy("component")
        .count()
        .select("count"),
        [(1024,)],
    )


def test_deduplication_shuffles_text_once(spark, small_data_dir, as_if_large):
    plan = get_executed_plan(
        drop_near_duplicates(spark.read.parquet(f"{small_data_dir}/documents.parquet"))
    )
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?key", plan)) == len(
        ["texts", "staying keys"]
    )


def test_query_formats_fingerprints_as_hex(spark, small_data_dir):
    rows = rows_of(
        spark.read.parquet(f"{small_data_dir}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in compute_expected_groups(rows)
    ]
    assert_rows(near_duplicates(spark, small_data_dir), expected)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        find_near_duplicate_groups(edge_case_df),
        [
            (doc_id, signed(value), group_id)
            for doc_id, value, group_id in compute_expected_groups(rows)
        ],
    )
    assert_rows(
        drop_near_duplicates(edge_case_df),
        [rows[i] + CONFLICTING_COLUMN_NAMES for i in (0, 4, 5, 7, 9, 10, 11)],
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
