"""Build the gold star schema from silver events and merge new events into its tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from watchlake.functions.times import parse_instant
from watchlake.functions.values import masked_address
from watchlake.operators.frames import deduplicate_by_max, lookup_join, with_timestamp
from watchlake.operators.star import StarSchema
from watchlake.schemas import (
    CHANNEL,
    PLAY_COUNT,
    PLAY_RATE,
    TOTAL_WATCH_TIME,
    UNKNOWN_TITLE,
)

PLAY_KEY = ("media_id", "visitor_id", "date")


def _event_time(events: DataFrame) -> Column:
    """Return the event timestamp, reusing the one a full refresh stores in silver to avoid parsing it per table."""
    return (
        col("event_time")
        if "event_time" in events.columns
        else parse_instant(col("captured_timestamp"))
    )


def _constant_measures(
    play_count: int, play_rate: float, total_watch_time: int
) -> dict[str, Column]:
    return {
        "play_count": lit(play_count).cast("long"),
        "play_rate": lit(play_rate).cast("double"),
        "total_watch_time": lit(total_watch_time).cast("long"),
    }


def build_media_dimension(events: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Build one row per video, with the title and timestamp of its earliest event."""
    # Hash-aggregate to one row per video and title first, to avoid sorting the events.
    titles = events.groupBy("media_id", "title").agg(
        F.min(_event_time(events)).alias("created_at")
    )
    earliest = deduplicate_by_max(titles, ["media_id"], [-unix_micros("created_at")])
    return earliest.select(
        "media_id", "title", lit(channel).alias("channel"), "created_at"
    )


def get_latest_visitor_records(events: DataFrame) -> DataFrame:
    """Return the latest event's timestamp (`seen_at`), IP address and country per visitor key, including null."""
    visitor_records = events.select(
        "visitor_id", _event_time(events).alias("seen_at"), "ip_address", "country"
    )
    return deduplicate_by_max(
        visitor_records, ["visitor_id"], ["seen_at", "ip_address", "country"]
    )


def build_visitor_dimension(events: DataFrame) -> DataFrame:
    """Build the visitor dimension from `get_latest_visitor_records`, dropping `seen_at`."""
    return get_latest_visitor_records(events).drop("seen_at")


def build_engagement_fact(
    events: DataFrame,
    play_count: int = PLAY_COUNT,
    play_rate: float = PLAY_RATE,
    total_watch_time: int = TOTAL_WATCH_TIME,
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per deduplicated event, including undated and anonymous events.

    `keeping` lists additional columns to pass through.
    """
    measures = (
        value.alias(name)
        for name, value in _constant_measures(
            play_count, play_rate, total_watch_time
        ).items()
    )
    date = _event_time(events).alias("date")
    return events.select(
        "media_id", "visitor_id", date, *measures, "watched_percent", *keeping
    )


def mask_addresses(visitors: DataFrame) -> DataFrame:
    """Mask the IP addresses in the visitor dimension."""
    return visitors.withColumn("ip_address", masked_address(col("ip_address")))


def build_star(events: DataFrame, mask_ips: bool = False) -> StarSchema:
    """Build the three gold tables from silver `events`, optionally masking IP addresses."""
    visitors = build_visitor_dimension(events)
    return StarSchema(
        build_engagement_fact(events),
        build_media_dimension(events),
        mask_addresses(visitors) if mask_ips else visitors,
    )


def merge_media(
    existing: DataFrame, events: DataFrame, channel: str = CHANNEL
) -> DataFrame:
    """Upsert videos from `events` into the media dimension, flagging inserts with `is_new`.

    Existing videos take their most recently extracted valid title and keep their other attributes.
    Failed title lookups and titles extracted before `titled_at` never overwrite an existing title.
    """
    valid_title = when(
        col("title") != UNKNOWN_TITLE,
        struct(col("extracted_at").alias("titled_at"), "title"),
    )
    incoming = events.groupBy("media_id").agg(
        F.max(valid_title).alias("landed"),
        F.min(_event_time(events)).alias("first_seen"),
    )
    joined = lookup_join(
        with_timestamp(existing, "created_at").withColumn("stored", lit(True)),
        incoming,
        "media_id",
        "full",
    )
    is_new = col("stored").isNull()
    latest_title = greatest(
        "landed", when(col("titled_at").isNotNull(), struct("titled_at", "title"))
    )
    return joined.select(
        "media_id",
        coalesce(latest_title["title"], when(is_new, UNKNOWN_TITLE), "title").alias(
            "title"
        ),
        when(is_new, channel).otherwise(col("channel")).alias("channel"),
        when(is_new, col("first_seen"))
        .otherwise(col("created_at"))
        .alias("created_at"),
        is_new.alias("is_new"),
        latest_title["titled_at"].alias("titled_at"),
    )


def detect_visitor_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or changed visitor records with their `outcome`, ignoring any older than the existing record.

    `incoming` is the output of `get_latest_visitor_records`.
    """
    location = struct("ip_address", "country")
    seen_at = struct("seen_at")
    previous = existing.select(
        "visitor_id", location.alias("old_place"), seen_at.alias("old_time")
    )
    joined = lookup_join(incoming, previous, "visitor_id")
    is_new = col("old_place").isNull()
    location_changed = location != col("old_place")
    changes = joined.where(
        is_new
        | (seen_at > col("old_time"))
        | (seen_at == col("old_time")) & location_changed
    )
    outcome = (
        when(is_new, "inserted").when(location_changed, "updated").otherwise("kept")
    )
    return changes.select(*incoming.columns, outcome.alias("outcome"))
