"""Landing-to-silver transforms: conform to the seven-column schema, cast the percent and deduplicate events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    map_contains_key,
    struct,
    when,
)

from watchlake.functions.times import (
    timestamp_literal,
    format_iso_timestamp,
    parse_instant,
    to_utc_date,
)
from watchlake.functions.values import finite_number, surrogate_key
from watchlake.operators.frames import (
    deduplicate_by_max,
    lookup_join,
    with_column_no_pushdown,
)
from watchlake.schemas import EVENT_KEY, UNKNOWN_TITLE

# Maps each silver column to its source field in the landed data.
SOURCE_FIELDS = {
    "media_id": "target_media_id",
    "title": "media_name",
    "visitor_id": "visitor_key",
    "ip_address": "ip",
    "country": "country",
    "captured_timestamp": "received_at",
    "watched_percent": "percent_viewed",
}

# Defaults for source fields missing from an entire load; a missing timestamp defaults to the run time.
DEFAULTS = {
    "media_id": "unknown_media",
    "title": UNKNOWN_TITLE,
    "visitor_id": "anonymous_visitor",
    "ip_address": "127.0.0.1",
    "country": "US",
    "watched_percent": "100.0",
}


def landed_event_key() -> list[Column]:
    """Return the three landed string columns that form the event key, aliased to their silver names."""
    return [col(SOURCE_FIELDS[name]).alias(name) for name in EVENT_KEY]


def _resolve_defaults(
    run_time: datetime | None, overrides: Mapping[str, str] | None
) -> dict[str, str]:
    return {
        **DEFAULTS,
        "captured_timestamp": format_iso_timestamp(
            run_time or datetime.now(timezone.utc)
        ),
        **(overrides or {}),
    }


def conform(
    landed: DataFrame,
    run_time: datetime | None = None,
    defaults: Mapping[str, str] | None = None,
    percent_scale: float = 1.0,
) -> DataFrame:
    """Conform landed or bronze rows to the silver schema, retaining `extracted_at` for deduplication.

    Defaults apply only to missing columns, never to null values. `percent_scale` supports feeds
    that report the watched fraction from 0 to 1.
    """
    input_cols = set(landed.columns)
    resolved_defaults = _resolve_defaults(run_time, defaults)
    columns = {
        column: (
            col(field).cast("string")
            if field in input_cols
            else lit(resolved_defaults[column])
        )
        for column, field in SOURCE_FIELDS.items()
    }
    scale = percent_scale if SOURCE_FIELDS["watched_percent"] in input_cols else 1.0
    columns["watched_percent"] = finite_number(columns["watched_percent"]) * scale
    columns["extracted_at"] = (
        col("extracted_at")
        if "extracted_at" in input_cols
        else lit(None).cast("string")
    )
    return landed.select(*(value.alias(name) for name, value in columns.items()))


def field_presence() -> list[Column]:
    """Return an aggregate named after each source field: true if any event's `fields` map contains it, even as null."""
    return [
        bool_or(map_contains_key("fields", field)).alias(field)
        for field in SOURCE_FIELDS.values()
    ]


def conform_by_load(
    events: DataFrame,
    run_time: datetime | None = None,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform (`load_date`, `fields`) rows like `conform`, detecting missing fields separately for each load."""
    resolved_defaults = _resolve_defaults(run_time, defaults)
    presence = events.groupBy("load_date").agg(
        struct(*field_presence()).alias("load_has")
    )
    columns = (
        when(col("load_has")[field], col("fields")[field])
        .otherwise(resolved_defaults[column])
        .alias(column)
        for column, field in SOURCE_FIELDS.items()
    )
    # The lookup is small enough to broadcast: one row per load date.
    conformed = lookup_join(events, broadcast(presence), "load_date").select(
        "load_date", *columns
    )
    return conformed.withColumn(
        "watched_percent", finite_number(col("watched_percent"))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the most recently extracted row for each event, breaking ties by highest watched percent."""
    return deduplicate_by_max(events, EVENT_KEY, ["extracted_at", "watched_percent"])


def get_latest_watch_percents(landed: DataFrame) -> DataFrame:
    """Return the latest watched percent per landed event, for queries that need no title, IP address or country."""
    return deduplicate_events(
        conform(landed).select(*EVENT_KEY, "extracted_at", "watched_percent")
    )


def with_surrogate_key(events: DataFrame) -> DataFrame:
    """Add the `surrogate_key` that downstream consumers use to identify an event."""
    return events.withColumn("surrogate_key", surrogate_key(*EVENT_KEY))


def with_event_day(
    events: DataFrame, timestamp_col: str = "captured_timestamp"
) -> DataFrame:
    """Add the event's UTC `day`, or null if it has no valid timestamp. Duplicates of an event share the same day."""
    return with_column_no_pushdown(
        events, "day", to_utc_date(parse_instant(col(timestamp_col)))
    )


def build_silver(conformed: DataFrame, run_time: datetime) -> DataFrame:
    """Build the silver table from conformed rows."""
    events = with_surrogate_key(deduplicate_events(conformed).drop("extracted_at"))
    return events.withColumn("silver_processed_at", timestamp_literal(run_time))
