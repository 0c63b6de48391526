"""Exact audience overlap between videos, regardless of how many videos a single visitor has played.

Regular visitors have played at most `ordinary_limit` videos, so each of their views produces a bounded
number of pairs. A crawler that played the whole catalog would pair every video with every other,
so pairs are never generated for such *heavy* visitors. Instead, each video gets a bitset of its heavy
visitors, and the number shared by two videos is the popcount of a bitwise AND.

The result is exact: pairs that share a regular visitor have their heavy-visitor count added. Any other
pair shares only heavy visitors, so it can reach the top k only if it is in the top k by that count alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    bit_count,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
)

from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import lookup_join, filter_not_null
from watchlake.operators.ranking import with_row_number, get_top_n_per_group
from watchlake.scratch import materialize, materialize_measured

ORDINARY_LIMIT = 256
# Bitsets are compared in blocks of BLOCK_VIDEOS x BLOCK_VIDEOS.
BLOCK_VIDEOS = 1024
_RANK_BITS = 32


def find_related_videos(
    plays: DataFrame, count: int = 5, ordinary_limit: int = ORDINARY_LIMIT
) -> DataFrame:
    """Return each video's top `count` related videos by shared visitors, with Jaccard similarity as `overlap`."""
    views = materialize(
        filter_not_null(plays, "media_id", "visitor_id")
        .select("visitor_id", "media_id")
        .distinct(),
        "views",
    )
    heavy_counts = (
        views.groupBy("visitor_id").count().where(col("count") > ordinary_limit)
    )
    heavy_ids, metrics = materialize_measured(
        heavy_counts.select("visitor_id"), "broad-visitors", count=F.count("*")
    )

    if metrics["count"]:
        bitsets = materialize(
            _build_heavy_visitor_bitsets(
                views, with_row_number(heavy_ids, ["visitor_id"], "seat")
            ),
            "bitsets",
        )
        regular_pairs = _add_heavy_visitor_overlaps(
            _count_regular_visitor_overlaps(
                lookup_join(views, heavy_ids, "visitor_id", "left_anti")
            ),
            bitsets,
        )
        pairs = get_top_n_per_group(
            regular_pairs, "media_id", _overlap_sort_order(), count
        ).drop("place")
        pairs = pairs.unionByName(_find_top_by_heavy_visitors(bitsets, count)).groupBy(
            "media_id", "related_media"
        )
        overlaps = pairs.agg(F.max("shared_visitors").alias("shared_visitors"))
    else:
        overlaps = _count_regular_visitor_overlaps(views)

    audience_sizes = views.groupBy("media_id").agg(F.count("*").alias("audience"))
    top_pairs = lookup_join(
        get_top_n_per_group(overlaps, "media_id", _overlap_sort_order(), count),
        audience_sizes,
        "media_id",
    )
    top_pairs = lookup_join(
        top_pairs,
        audience_sizes.toDF("related_media", "related_audience"),
        "related_media",
    )
    shared_visitors = col("shared_visitors")
    jaccard = shared_visitors / (
        col("audience") + col("related_audience") - shared_visitors
    )
    return top_pairs.select(
        "media_id", "place", "related_media", shared_visitors, jaccard.alias("overlap")
    )


def _overlap_sort_order() -> list[Column]:
    return [desc("shared_visitors"), asc("related_media")]


def _count_regular_visitor_overlaps(views: DataFrame) -> DataFrame:
    """Count shared regular visitors per video pair. Pairs are counted in one direction and then mirrored."""
    visitor_videos = views.groupBy("visitor_id").agg(
        sort_array(collect_list("media_id")).alias("videos")
    )
    exploded = visitor_videos.select(
        "videos", posexplode("videos").alias("position", "one")
    )
    pairs = exploded.select(
        "one", explode(F.slice("videos", 1, "position")).alias("other")
    )
    counts = pairs.groupBy("one", "other").count()
    directions = array(
        struct(col("one").alias("media_id"), col("other").alias("related_media")),
        struct(col("other").alias("media_id"), col("one").alias("related_media")),
    )
    return counts.select(inline(directions), col("count").alias("shared_visitors"))


def _build_heavy_visitor_bitsets(
    views: DataFrame, bit_positions: DataFrame
) -> DataFrame:
    """Return each video's heavy visitors as a sparse `bitset` of non-zero 64-bit words, with their count (`breadth`)."""
    grouped = lookup_join(views, bit_positions, "visitor_id", "inner").groupBy(
        "media_id", expr("seat div 64").alias("word")
    )
    words = grouped.agg(expr("bit_or(shiftleft(1L, int(seat % 64)))").alias("bits"))
    bitset = sort_array(collect_list(struct("word", "bits"))).alias("bitset")
    return words.groupBy("media_id").agg(
        bitset, F.sum(bit_count("bits")).alias("breadth")
    )


def _add_heavy_visitor_overlaps(pairs: DataFrame, bitsets: DataFrame) -> DataFrame:
    word_maps = bitsets.select("media_id", map_from_entries("bitset").alias("own"))
    joined = lookup_join(
        lookup_join(pairs, word_maps, "media_id"),
        word_maps.toDF("related_media", "other"),
        "related_media",
    )
    popcounts = map_zip_with(
        "own",
        "other",
        lambda word, left, right: zero_if_null(bit_count(left.bitwiseAND(right))),
    )
    heavy_overlap = zero_if_null(
        aggregate(map_values(popcounts), lit(0).cast("long"), lambda acc, x: acc + x)
    )
    return joined.withColumn(
        "shared_visitors", col("shared_visitors") + heavy_overlap
    ).select(*pairs.columns)


def _find_top_by_heavy_visitors(bitsets: DataFrame, count: int) -> DataFrame:
    """Return each video's top matches by heavy visitors alone, fetching one extra to allow for the self-match.

    Videos with identical bitsets share a single search. Ties are broken by smallest id, so only the
    first `count + 1` videos per bitset need to be candidates.
    """
    top_per_bitset = with_row_number(
        get_top_n_per_group(bitsets, "bitset", ["media_id"], count + 1),
        ["media_id"],
        "rank",
    )
    candidates = materialize(
        top_per_bitset.orderBy(desc("breadth"), "rank"), "candidates"
    )
    queries = candidates.where(col("place") == 1).repartition(
        bitsets.sparkSession.sparkContext.defaultParallelism
    )
    top_k = _search_top_k_overlaps(queries, sorted(candidates.inputFiles()), count + 1)
    top_k_media = lookup_join(
        top_k,
        candidates.selectExpr("rank AS related_rank", "media_id AS related_media"),
        "related_rank",
    )
    matches = top_k_media.groupBy("rank").agg(
        collect_list(struct("related_media", "shared_visitors")).alias("partners")
    )
    matches = matches.join(candidates, "rank").select("bitset", "partners")
    pairs = lookup_join(bitsets, matches, "bitset", "inner").select(
        "media_id", inline("partners")
    )
    return pairs.where(col("media_id") != col("related_media"))


def _search_top_k_overlaps(
    queries: DataFrame, candidate_files: list[str], k: int
) -> DataFrame:
    """Return each query video's top `k` candidates by shared bits, as (`rank`, `related_rank`, `shared_visitors`).

    For each block of queries, a task streams the candidates by descending `breadth` and retains only the
    top `k` per query. An overlap cannot exceed the smaller `breadth` of the two videos, and this upper
    bound prunes most blocks. No pairs are shuffled.
    """
    block_size = BLOCK_VIDEOS
    max_rank = (1 << _RANK_BITS) - 1

    def iter_candidate_blocks():
        for uri in candidate_files:
            filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(
                    block_size, columns=["rank", "bitset", "breadth"]
                )

    def index_by_word(videos):
        entries = videos["bitset"].flatten()
        rows = pc.list_parent_indices(videos["bitset"]).to_numpy()
        words = entries.field("word").to_numpy()
        bits = entries.field("bits").to_numpy().view(np.uint64)
        order = np.argsort(words)
        groups = np.split(order, np.flatnonzero(np.diff(words[order])) + 1)
        return {words[group[0]]: (rows[group], bits[group]) for group in groups}

    def count_shared_bits(left, right):
        counts = np.zeros((len(left), len(right)), np.int64)
        left_words = index_by_word(left)
        right_words = index_by_word(right)
        for word in left_words.keys() & right_words.keys():
            (rows, left_bits), (columns, right_bits) = (
                left_words[word],
                right_words[word],
            )
            counts[np.ix_(rows, columns)] += np.bitwise_count(
                left_bits[:, None] & right_bits
            )
        return counts

    def search_block(query_block):
        # Scores pack the overlap into the high bits and the inverted rank into the low bits. Column 0 is the row minimum.
        top_scores = np.zeros((len(query_block), k), np.int64)
        for candidates in iter_candidate_blocks():
            upper_bound = (
                np.minimum(
                    query_block["breadth"].to_numpy(), candidates["breadth"][0].as_py()
                )
                << _RANK_BITS
            )
            if not (upper_bound + max_rank > top_scores[:, 0]).any():
                break
            tiebreak = max_rank - candidates["rank"].to_numpy()
            if (can_improve := upper_bound + tiebreak.max() > top_scores[:, 0]).any():
                scores = np.hstack(
                    [
                        top_scores[can_improve],
                        count_shared_bits(query_block.filter(can_improve), candidates)
                        << _RANK_BITS
                        | tiebreak,
                    ]
                )
                top_scores[can_improve] = np.partition(scores, -k)[:, -k:]
        rows, columns = np.nonzero(top_scores > max_rank)
        arrays = [
            query_block["rank"].to_numpy()[rows],
            ~top_scores[rows, columns] & max_rank,
            top_scores[rows, columns] >> _RANK_BITS,
        ]
        return pa.record_batch(arrays, ["rank", "related_rank", "shared_visitors"])

    def search_partition(batches):
        for batch in batches:
            batch = batch.sort_by("breadth")
            yield from (
                search_block(batch[start : start + block_size])
                for start in range(0, len(batch), block_size)
            )

    return queries.mapInArrow(
        search_partition, "rank bigint, related_rank bigint, shared_visitors bigint"
    )
