"""Approximate aggregations using mergeable sketches, for histories where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from watchlake.functions.times import to_utc_date, week_start
from watchlake.operators.frames import dated, filter_not_null
from watchlake.operators.metrics import total_plays, filter_known_depth

# 2 ** 13 registers: a standard error of about 1.1% in at most 8 KB, and near-exact at low cardinality.
REACH_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Partial sketches are first merged into this many groups, so that no single task receives all of them.
MERGE_GROUPS = 256


def _visitor_sketch(precision: int) -> Column:
    """Build a HyperLogLog sketch of non-null visitor ids, hashed first because the sketch ignores empty strings."""
    visitor_id = col("visitor_id")
    return hll_sketch_agg(when(visitor_id.isNotNull(), xxhash64(visitor_id)), precision)


def estimate_video_reach(
    plays: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Return exact plays and estimated unique visitors per video, plus a grand total row with a null `media_id`."""
    estimate = hll_sketch_estimate(_visitor_sketch(precision)).alias("approx_visitors")
    return (
        filter_not_null(plays, "media_id")
        .rollup("media_id")
        .agg(total_plays(), estimate)
    )


def build_daily_reach_sketches(
    plays_with_location: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Return the play count and a bounded-size visitor sketch per `country` and `day`."""
    valid_plays = dated(filter_not_null(plays_with_location, "visitor_id", "country"))
    grouped = valid_plays.groupBy("country", to_utc_date(col("date")).alias("day"))
    return grouped.agg(total_plays(), _visitor_sketch(precision).alias("visitors"))


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into plays and estimated unique visitors per country at day, week and month grain."""
    period_starts = daily_sketches.withColumns(
        {"week": week_start(col("day")), "month": trunc("day", "month")}
    )
    periods = period_starts.unpivot(
        ["country", "plays", "visitors"],
        ["day", "week", "month"],
        "grain",
        "period_start",
    )
    return periods.groupBy("country", "grain", "period_start").agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
    )


def estimate_watch_quantiles(
    plays: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 90),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of watched percent per video. Each estimate is an observed value, not an interpolation."""
    estimates = percentile_approx(
        "watched_percent", [percentile / 100 for percentile in percentiles], accuracy
    )
    grouped = filter_known_depth(filter_not_null(plays, "media_id")).groupBy("media_id")
    return grouped.agg(count("*").alias("events"), estimates.alias("estimates")).select(
        "media_id",
        "events",
        *(
            col("estimates")[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_ips(landed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find, in one pass, every IP address with at least `min_share` of the rows and none with under half of that.

    Each task maintains a frequent-items sketch with a fixed number of counters. Its error is at most
    3.5 / num_counters of the rows, here under a quarter of `min_share`, so a threshold at three quarters
    of `min_share` separates the two cases.
    """
    num_counters = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketches = (
        filter_not_null(landed, "ip")
        .select("ip", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(ip, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant because Spark's approx_top_k_combine fails on empty partitions.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_ips = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {k})")), "total_rows"
    )
    return top_ips.toDF("ip", "approx_rows", "total_rows").where(
        col("approx_rows") >= 0.75 * min_share * col("total_rows")
    )
