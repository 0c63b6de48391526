"""Approximate queries based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.jobs.medallion import write_gold_table
from watchlake.operators import sketches
from watchlake.plans.dataset import (
    Source,
    landing_events,
    resolve_output_lake,
    read_plays_with_location,
    stored_plays,
)


def approx_video_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate unique visitors per video and overall."""
    return sketches.estimate_video_reach(stored_plays(spark, source))


def reach_summary_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Write a visitor sketch per day and country, then roll them up into daily, weekly and monthly reach."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_plays_with_location(spark, source)
    )
    return sketches.estimate_reach_by_period(
        write_gold_table(
            daily_sketches, resolve_output_lake(spark, source), "daily_reach"
        )
    )


def approx_watch_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and 90th percentile of watch depth per video."""
    return sketches.estimate_watch_quantiles(stored_plays(spark, source))


def heavy_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy-hitter IP addresses, such as gateways and kiosks, by share of traffic."""
    return sketches.find_heavy_hitter_ips(landing_events(spark, source))
