"""Metrics by viewing channel. The channel is constant in gold, so this uses the landed embed URL and device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower, nullif, regexp_extract

from watchlake.functions.values import finite_number
from watchlake.operators.metrics import active_videos, avg_watched_pct, unique_visitors
from watchlake.operators.silver import landed_event_key, deduplicate_events

_URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def channel_performance(landed: DataFrame) -> DataFrame:
    """Aggregate KPIs per embedding `site` and device `platform`, either of which is null if unknown."""
    events = landed.select(
        *landed_event_key(),
        "extracted_at",
        finite_number(col("percent_viewed")).alias("watched_percent"),
        nullif(lower(regexp_extract("embed_url", _URL_HOST_PATTERN, 1)), lit("")).alias(
            "site"
        ),
        "device.platform",
    )
    channels = deduplicate_events(events).groupBy("site", "platform")
    return channels.agg(
        count("*").alias("plays"), unique_visitors(), avg_watched_pct(), active_videos()
    )
