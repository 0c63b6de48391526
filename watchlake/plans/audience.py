"""Audience behavior queries: channels, retention, sessions, journeys and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.operators import (
    centrality,
    channels,
    identity,
    related,
    sessions,
    silver,
    titles,
    trends,
)
from watchlake.plans.dataset import Source, landing_events, stored_plays


def channel_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate plays and watch depth by site and device platform."""
    return channels.channel_performance(landing_events(spark, source))


def video_retention_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each video's plays that reach each watch depth."""
    return trends.compute_retention_curve(stored_plays(spark, source))


def rolling_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Count new visitors and rolling 1-, 7- and 28-day unique visitors per day."""
    return trends.rolling_audience(stored_plays(spark, source))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return trends.cohort_retention(stored_plays(spark, source))


def weekly_video_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the week-over-week change in each video's plays."""
    return trends.weekly_video_growth(stored_plays(spark, source))


def plays_by_title_version(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate plays and watch depth by title version to measure the effect of renaming a video."""
    events = landing_events(spark, source)
    return titles.aggregate_plays_by_version(
        silver.get_latest_watch_percents(events), titles.build_title_history(events)
    )


def viewing_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each visitor's plays with a 30-minute inactivity timeout."""
    return sessions.viewing_sessions(stored_plays(spark, source))


def next_video_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts and shares of transitions from one video to the next."""
    return sessions.compute_transition_shares(stored_plays(spark, source))


def burst_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Detect visitors with bot-like bursts of plays."""
    return sessions.detect_burst_visitors(stored_plays(spark, source))


def related_videos(spark: SparkSession, source: Source) -> DataFrame:
    """Return each video's top five related videos, ranked by shared visitors."""
    return related.find_related_videos(stored_plays(spark, source))


def video_journey_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each video's PageRank centrality in the transition graph."""
    return centrality.compute_journey_rank(stored_plays(spark, source))


def visitor_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve visitor keys into households linked by shared IP addresses."""
    return identity.resolve_identities(landing_events(spark, source))
