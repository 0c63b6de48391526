"""Near-duplicate detection using SimHash fingerprints and pivot-based candidate pruning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from watchlake.llm.joins import salted_left_join, document_key, get_unique_column_name
from watchlake.llm.texts import apply_text_udf
from watchlake.operators.components import connected_components
from watchlake.scratch import materialize, materialize_measured

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching fingerprints of `shingle_words`-word shingles within Hamming distance `max_distance`.

    `pivots` and `cell_limit` (the maximum number of fingerprints per bucket) affect only performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    pivots: int = 16
    cell_limit: int = 1024

    def __post_init__(self) -> None:
        if self.cell_limit < 2**self.max_distance:
            raise ValueError(
                "cell_limit must be at least 2 ** max_distance, or crowded cells could not be split"
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (bigint) and `component_id`, the minimum id in its connected component.

    The search finds every matching pair. Fingerprints are deduplicated before comparison, then
    assigned to size-limited buckets so that every near-duplicate pair shares at least one.

    Texts that are null or have no words get fingerprint zero and are matched normally. Texts are never
    truncated, and duplicate rows are preserved. Rows with null ids are still grouped, but
    `component_id` is null only if every id in the group is null. Empty input gives empty output.
    """
    groups = _assign_groups(documents, config)
    return groups.select(
        "key.doc_id", "fingerprint", col("keeper.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, preserving all input columns.

    Keeps the row with the minimum id, nulls last. Ties are broken by the lowest text hash, then the lowest row hash.
    """
    key_col = get_unique_column_name(documents, "key")
    row_num_col = get_unique_column_name(documents, "place")
    _, first_rows, representatives = _cluster_fingerprints(documents, config)
    duplicates = representatives.join(first_rows, "fingerprint").where(
        col("keeper") != col("first")
    )
    retained_keys = first_rows.join(duplicates, "fingerprint", "anti").select(
        col("first.key").alias(key_col)
    )
    # Spark also applies the window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in documents.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(*non_text_cols)))
    )
    ranked = documents.withColumn(key_col, document_key()).withColumn(
        row_num_col, row_number().over(dedup_window)
    )
    return (
        ranked.where(col(row_num_col) == 1)
        .join(retained_keys, key_col)
        .drop(key_col, row_num_col)
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute a text's SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than `shingle_words`
    is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return apply_text_udf(fingerprint_batch, "bigint", text)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    spanning: bool = False,
) -> DataFrame:
    """Return (`fingerprint`, `other`) for each near-duplicate pair of distinct `fingerprints`, once per shared bucket.

    With `spanning`, each bucket's pairs are reduced to at most one edge per member, preserving connectivity.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(
        0, 2**BITS, config.pivots, np.uint64
    )
    compare = partial(
        _compare_within_buckets,
        pivots=pivots,
        max_distance=config.max_distance,
        spanning=spanning,
    )
    return _build_candidate_buckets(fingerprints, config).mapInArrow(
        compare, "fingerprint bigint, other bigint"
    )


def _assign_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    doc_fingerprints, first_rows, representatives = _cluster_fingerprints(
        documents, config
    )
    duplicate_groups = first_rows.join(representatives, "fingerprint", "left").where(
        (col("rows") > 1) | col("keeper").isNotNull()
    )
    duplicate_groups = duplicate_groups.select(
        "fingerprint", coalesce("keeper", "first").alias("keeper")
    )
    return salted_left_join(
        doc_fingerprints, duplicate_groups, ["fingerprint"], "keepers"
    ).withColumn("keeper", coalesce("keeper", _dedup_sort_key()))


def _cluster_fingerprints(
    documents: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per row, the `first` row per fingerprint, and the group representative (`keeper`) per matched fingerprint."""
    fingerprint_col = fingerprint(shingle_words=config.shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint_col), "fingerprints"
    )
    first_rows = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("rows")
    )
    first_rows = materialize(first_rows, "distinct-fingerprints")
    components = connected_components(
        find_near_duplicate_edges(first_rows, config, spanning=True)
    ).toDF("fingerprint", "component")
    representatives = (
        components.join(first_rows, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    return (
        doc_fingerprints,
        first_rows,
        salted_left_join(components, representatives, ["component"], "keepers").drop(
            "component"
        ),
    )


def _dedup_sort_key() -> Column:
    return struct(col("key.doc_id").isNull().alias("unnamed"), "key")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _build_candidate_buckets(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Group fingerprints into buckets of 2 to `cell_limit` so that every near-duplicate pair shares one.

    Fingerprints in a bucket match on the bits in its `mask`. When the remaining bits are split into
    `max_distance + 1` blocks, a near-duplicate pair must match on at least one block, so oversized
    buckets can be split without losing pairs.
    """
    bucket_keys = ["mask", "bits"]
    members, masks, finalized_dfs = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({_refine_masks(mask, config.max_distance + 1)})"
            for mask in masks
        )
        members = members.select(
            "fingerprint", explode(expr(f"map({mask_map_sql})[mask]")).alias("mask")
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized_buckets = (
            members.groupBy(*bucket_keys)
            .count()
            .where(col("count") > config.cell_limit)
        )
        oversized_buckets, metrics = materialize_measured(
            oversized_buckets, "crowded-cells", masks=collect_set("mask")
        )
        if masks := list(metrics["masks"]):
            members = materialize(
                salted_left_join(
                    members, oversized_buckets, bucket_keys, "crowded-cells"
                ),
                "cell-members",
            )
            finalized_dfs.append(members.where(col("count").isNull()).drop("count"))
            members = members.where(col("count").isNotNull())
    buckets = (
        reduce(DataFrame.unionByName, finalized_dfs, members)
        .groupBy(*bucket_keys)
        .agg(collect_list("fingerprint").alias("all"))
    )
    return buckets.select("all").where(size("all") > 1)


def _refine_masks(mask: int, n_blocks: int) -> str:
    """Split the unset bits of `mask` into `n_blocks` blocks and return each `mask | block` as a SQL literal."""
    unset_bits = [
        bit for bit in (np.int64(1) << np.arange(BITS)).tolist() if not mask & bit
    ]
    return ", ".join(
        f"{mask | sum(unset_bits[block::n_blocks])}L" for block in range(n_blocks)
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    max_distance: int,
    spanning: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BUCKET_BATCH_SIZE):
            buckets = batch["all"][start : start + _BUCKET_BATCH_SIZE]
            fingerprints = buckets.flatten().to_numpy()
            pair_batches = _find_near_pairs(
                fingerprints.view(np.uint64),
                pc.list_parent_indices(buckets).to_numpy(),
                pivots,
                max_distance,
            )
            for edges in (
                [_build_spanning_edges(fingerprints, pair_batches)]
                if spanning
                else pair_batches
            ):
                yield pa.record_batch(
                    list(fingerprints[edges]), ["fingerprint", "other"]
                )


def _find_near_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield the near-duplicate pairs within each bucket in batches, as index arrays of shape (2, n).

    By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
    bound on their distance. Sorting by the first pivot distance limits the search to a narrow window,
    the other pivots prune most of those pairs, and only the rest need an exact Hamming distance check.
    """
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]
    ).astype(np.int8)
    sort_keys = bucket_ids * 4 * BITS + pivot_distances[0]
    order = np.argsort(sort_keys)
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, "right"
    )
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < window_ends[left]]):
        pairs = order[np.stack([left, left + offset])]
        candidates = pairs[
            :,
            np.abs(pivot_distances[:, pairs[0]] - pivot_distances[:, pairs[1]]).max(
                axis=0
            )
            <= max_distance,
        ]
        matches = candidates[
            :,
            np.bitwise_count(fingerprints[candidates[0]] ^ fingerprints[candidates[1]])
            <= max_distance,
        ]
        if matches.size:
            yield matches
        offset += 1


def _build_spanning_edges(
    fingerprints: np.ndarray, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Link each fingerprint to its component's minimum using union-find and return the edges as a (2, n) index array."""
    _, first_indices, node_ids = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    parents = np.arange(len(first_indices))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parents[nodes] != parents[parents[nodes]]).any():
            parents[nodes] = parents[parents[nodes]]
        return parents[nodes]

    for pairs in pair_batches:
        while np.not_equal(*(roots := find_roots(node_ids[pairs]))).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
    edges = np.stack(
        [first_indices, first_indices[find_roots(np.arange(len(first_indices)))]]
    )
    return edges[:, edges[0] != edges[1]]
