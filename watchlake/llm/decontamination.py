"""Finding benchmark items in documents by the SimHash of item-sized windows, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from watchlake.llm.arrays import slice_array, bind_once
from watchlake.llm.joins import (
    broadcast_if_small,
    document_key,
    broadcast_join_in_slices,
    get_unique_column_name,
)
from watchlake.operators.frames import with_column_no_pushdown
from watchlake.scratch import materialize

WORD = r"[\p{L}\p{N}\p{M}]+"

_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]
# Weights are whole numbers, so that sums and fingerprints do not depend on the order of rows.
_MAX_SHINGLE_WEIGHT = 1000
_SIMILARITY_SCALE = 1_000_000_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """A window matches an item within `radius` differing bits and from `min_similarity` on.

    The default radius admits nine in ten windows of similarity 0.8, 99.7% of those of 0.9 and every
    verbatim one. `blocks` changes only the cost: fewer give a larger index and fewer false candidates.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def block_bits(self) -> list[list[int]]:
        return [_BIT_MASKS[block :: self.blocks] for block in range(self.blocks)]

    def block_radius(self) -> int:
        """Fingerprints within `radius` differ in no more bits than this in at least one block."""
        return self.radius // self.blocks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """The best window of each document for each item of `benchmark` (`item_id`, `text`) that it holds.

    Returns `doc_id`, `item_id`, `similarity`, `first_word` (from 0) and the fingerprints' `distance`.
    Case and punctuation are ignored. A window starts at any word and has as many shingles as the item,
    or fewer at the end of the text. A shingle weighs less the more items have it, so shared
    instructions count for little. The similarity is the weight of the distinct shingles that both
    have, over that of the heavier one. Of equally similar windows the first wins.

    Texts are searched whole. Null and empty texts, and documents and items shorter than a shingle, match
    nothing. Items with the same words are one item, named by the least id. Rows with the same id and
    text are one document, and a null id is an id. If either table is empty, so is the result.
    """
    return _find_leaks_by_key(documents, benchmark, search).select(
        "key.doc_id", "item_id", "similarity", "first_word", "distance"
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Every row's `doc_id`, `contaminated` and `n_items` by `find_leaks`, with the best `similarity` and its `item_id`.

    A clean row has similarity 0 and no item. Of equally similar items the least id is named.
    """
    found = (
        _find_leaks_by_key(documents, benchmark, search)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            F.min(struct(-col("similarity"), "item_id"))["item_id"].alias("item_id"),
        )
    )
    rows = documents.select(document_key().alias("key")).join(
        broadcast_if_small(found, "leaks"), "key", "left"
    )
    contaminated = col("n_items").isNotNull().alias("contaminated")
    flags = rows.select("key.doc_id", contaminated, "n_items", "similarity", "item_id")
    return flags.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """The rows in which `find_leaks` finds nothing, with all their columns; repeated rows stay or go together."""
    key = get_unique_column_name(documents, "key")
    leaking = (
        _find_leaks_by_key(documents, benchmark, search)
        .select(col("key").alias(key))
        .distinct()
    )
    return documents.join(
        broadcast_if_small(leaking, "leaks"), document_key() == col(key), "anti"
    )


def _find_leaks_by_key(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "text")
    item_shingles = _build_item_shingles(benchmark, search)
    windows = _fingerprint_windows(
        texts,
        _find_candidate_starts(texts, item_shingles, search),
        item_shingles,
        search,
    )
    candidates = _join_within_hamming_radius(windows, item_shingles, search)

    pair = ["key", "item", "item_id", "first_word", "distance", "heavier"]
    shingles = candidates.select(*pair, explode("shingles").alias("shingle"))
    weights = item_shingles.select("item", "shingle", "weight")
    shared = broadcast_join_in_slices(
        shingles, weights, ["item", "shingle"], "item-weights"
    )
    verified = shared.groupBy(*pair).agg(
        (F.sum("weight") / col("heavier")).alias("similarity")
    )
    best = F.min(
        struct(-col("similarity"), "first_word", "similarity", "distance")
    ).alias("best")
    leaks = (
        verified.where(col("similarity") >= search.min_similarity)
        .groupBy("key", "item", "item_id")
        .agg(best)
    )
    return leaks.select(
        "key", "item_id", "best.similarity", "best.first_word", "best.distance"
    )


def _hash_shingles(search: LeakSearchConfig) -> Column:
    """The hashes of the shingles of `text`, in order; null if it has none."""

    def hashes(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            return xxhash64(
                *(words[start + step] for step in range(search.shingle_words))
            )

        last_start = size(words) - search.shingle_words
        return when(
            last_start >= 0, transform(sequence(lit(0), last_start), shingle_at)
        )

    return bind_once(regexp_extract_all(lower("text"), lit(WORD), 0), hashes)


def _weighted_simhash() -> Column:
    """An aggregate: the bits that are set in shingles of over half the group's weight."""
    votes = (
        f"if(2 * sum(if(shingle & {bit}L = 0, 0, weight)) > sum(weight), {bit}L, 0L)"
        for bit in _BIT_MASKS
    )
    return expr(" | ".join(votes))


def _build_item_shingles(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """The distinct shingles of each `item` with their `weight`, the item's `size` in shingles and `item_weight`."""
    items = benchmark.groupBy(_hash_shingles(search).alias("shingles")).agg(
        F.min("item_id").alias("item_id")
    )
    shingles = items.select(
        xxhash64("shingles").alias("item"),
        "item_id",
        size("shingles").alias("size"),
        explode(array_distinct("shingles")).alias("shingle"),
    )
    weights = shingles.groupBy("shingle").agg(
        ceil(_MAX_SHINGLE_WEIGHT / (1 + log(F.count("*")))).alias("weight")
    )
    item_weight = F.sum("weight").over(Window.partitionBy("item"))
    return materialize(
        shingles.join(weights, "shingle").withColumn("item_weight", item_weight),
        "item-shingles",
    )


def _find_candidate_starts(
    texts: DataFrame, item_shingles: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """For each document, the `runs` of starts at which a window of some size could pass verification.

    A shingle adds to a window's similarity at most its greatest share of any item of that size. Windows
    whose shares add up to too little cannot match, so leaving them unhashed changes no result. This is
    the only step that splits every text into words, and it shuffles only the shingles that some item has.
    """
    share = F.max(ceil(col("weight") * _SIMILARITY_SCALE / col("item_weight"))).alias(
        "share"
    )
    shares = item_shingles.groupBy("shingle", "size").agg(share)
    shingles = texts.select(
        "key", posexplode(_hash_shingles(search)).alias("place", "shingle")
    )
    hits = broadcast_join_in_slices(shingles, shares, ["shingle"], "shingle-shares")

    enters = struct(
        greatest(col("place") - col("size") + 1, lit(0)).alias("start"), "share"
    )
    leaves = struct((col("place") + 1).alias("start"), (-col("share")).alias("share"))
    changes = hits.select("key", "size", inline(array(enters, leaves)))
    changes = changes.groupBy("key", "size", "start").agg(
        F.sum("share").alias("change")
    )
    sliding = Window.partitionBy("key").orderBy("size", "start")
    bounds = changes.withColumns(
        {
            "bound": F.sum("change").over(sliding),
            "starts": lead("start").over(sliding) - col("start"),
        }
    )
    promising = bounds.where(
        col("bound") >= max(1, int(search.min_similarity * _SIMILARITY_SCALE))
    )
    return promising.groupBy("key").agg(
        collect_list(struct("size", "start", "starts")).alias("runs")
    )


def _fingerprint_windows(
    texts: DataFrame,
    starts: DataFrame,
    item_shingles: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """The windows at `starts`, each with its `fingerprint`, `window_weight` and distinct `shingles`."""

    def with_stretch(run: Column) -> Column:
        return run.withField(
            "stretch",
            slice_array(col("shingles"), run["start"], run["starts"] + run["size"] - 1),
        )

    def window_at(step: Column) -> Column:
        return array_distinct(slice_array(col("stretch"), step, col("size")))

    suspects = with_column_no_pushdown(
        texts.join(broadcast_if_small(starts, "suspects"), "key"),
        "shingles",
        _hash_shingles(search),
    )
    run = ["key", "size", "start"]
    stretches = suspects.select(
        "key", inline(transform("runs", with_stretch))
    ).dropDuplicates(run)
    windows = stretches.withColumn("step", explode(sequence(lit(0), col("starts") - 1)))
    shingles = windows.select(
        *run, "step", explode(window_at(col("step"))).alias("shingle")
    )

    lighter = (
        item_shingles.where(col("weight") < _MAX_SHINGLE_WEIGHT)
        .select("shingle", "weight")
        .distinct()
    )
    weighted = broadcast_join_in_slices(
        shingles, lighter, ["shingle"], "shared-shingles", "left"
    )
    windows = (
        weighted.fillna(_MAX_SHINGLE_WEIGHT, ["weight"])
        .groupBy(*run, "step")
        .agg(
            _weighted_simhash().alias("fingerprint"),
            F.sum("weight").alias("window_weight"),
            collect_list("shingle").alias("shingles"),
        )
    )
    return materialize(
        windows.withColumn("first_word", col("start") + col("step")), "windows"
    )


def _join_within_hamming_radius(
    windows: DataFrame, item_shingles: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Every pair of a window and an item of its size whose fingerprints lie within the radius, once.

    This is multi-index hashing (Norouzi, Punjani and Fleet). Each block of an item's fingerprint is
    indexed under all values within the block radius, so such a pair meets in at least one block.
    """
    masks = [sum(bits) for bits in search.block_bits()]
    probes = ", ".join(
        f"struct({sum(bits)}L AS mask, {sum(flipped)}L AS flip)"
        for bits in search.block_bits()
        for count in range(search.block_radius() + 1)
        for flipped in combinations(bits, count)
    )
    items = item_shingles.groupBy("item", "item_id", "size", "item_weight").agg(
        _weighted_simhash().alias("item_fingerprint")
    )
    index = items.selectExpr("*", f"inline(array({probes}))")
    index = index.withColumn("bits", expr("(item_fingerprint ^ flip) & mask")).drop(
        "flip"
    )
    blocks = windows.withColumn("mask", explode(lit(masks))).withColumn(
        "bits", expr("fingerprint & mask")
    )
    met = broadcast_join_in_slices(
        blocks, index, ["size", "mask", "bits"], "hamming-index"
    )

    difference = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    close_blocks = (
        when(bit_count(difference.bitwiseAND(mask)) <= search.block_radius(), mask)
        for mask in masks
    )
    heavier = greatest("window_weight", "item_weight")
    pairs = met.withColumns({"distance": bit_count(difference), "heavier": heavier})
    return pairs.where(
        (col("distance") <= search.radius) & (col("mask") == coalesce(*close_blocks))
    )
