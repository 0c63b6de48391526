"""Video titles: extraction from metadata responses, event enrichment and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from watchlake.functions.json_text import get_string_field
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import deduplicate_by_max, lookup_join
from watchlake.operators.paging import filter_rejected
from watchlake.operators.silver import with_event_day
from watchlake.schemas import UNKNOWN_TITLE


def get_latest_titles(media_responses: DataFrame) -> DataFrame:
    """Return each video's latest response as (`media_id`, `status`, `media_name`), even if only earlier ones succeeded."""
    title = when(col("status") == 200, get_string_field(col("body"), "name"))
    responses = media_responses.select(
        "media_id", "request_id", "status", title.alias("media_name")
    )
    return deduplicate_by_max(responses, ["media_id"], ["request_id"]).drop(
        "request_id"
    )


def get_tracked_titles(
    tracked_videos: DataFrame, media_responses: DataFrame
) -> DataFrame:
    """Return the lookup status and title for each tracked video, using the default title if the lookup failed."""
    titles = (
        tracked_videos.select("media_id")
        .distinct()
        .join(get_latest_titles(media_responses), "media_id", "left")
    )
    return titles.fillna({"media_name": UNKNOWN_TITLE})


def get_failed_lookups(
    tracked_videos: DataFrame, media_responses: DataFrame
) -> DataFrame:
    """Return error responses for tracked videos in the rejected pages schema, with a null `page`."""
    errors = media_responses.where(col("status") != 200).join(
        tracked_videos, "media_id", "left_semi"
    )
    return filter_rejected(
        errors.withColumns({"page": lit(None).cast("int"), "reason": lit("status")})
    )


def with_titles(
    events: DataFrame, titles: DataFrame, media_id_col: str = "media_id"
) -> DataFrame:
    """Add `media_name` from the output of `get_latest_titles`, or the default title, without duplicating rows."""
    title_lookup = titles.select(col("media_id").alias(media_id_col), "media_name")
    return lookup_join(events, title_lookup, media_id_col).fillna(
        {"media_name": UNKNOWN_TITLE}
    )


def refresh_titles(landed: DataFrame, media_responses: DataFrame) -> DataFrame:
    """Replace the titles of landed events with the latest ones, flagging differences in `changed`."""
    enriched = with_titles(
        landed.withColumnRenamed("media_name", "landed_name"),
        get_latest_titles(media_responses),
        "target_media_id",
    )
    return enriched.withColumn(
        "changed", ~col("media_name").eqNullSafe(col("landed_name"))
    ).drop("landed_name")


def build_title_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history per video, with each version valid from its load date until the next change.

    Events are first deduplicated to one title per video and day, so a window partition has at most one row per day.
    """
    known_titles = landed.where(col("media_name") != UNKNOWN_TITLE).select(
        col("target_media_id").alias("media_id"),
        "load_date",
        "extracted_at",
        col("media_name").alias("title"),
    )
    daily_titles = deduplicate_by_max(
        known_titles, ["media_id", "load_date"], ["extracted_at", "title"]
    )
    video_window = Window.partitionBy("media_id").orderBy("load_date")
    is_change = ~col("title").eqNullSafe(lag("title").over(video_window))
    changes = daily_titles.withColumn("is_change", is_change).where("is_change")
    return changes.select(
        "media_id",
        row_number().over(video_window).alias("version_no"),
        "title",
        col("load_date").alias("valid_from"),
        lead("load_date").over(video_window).alias("valid_to"),
    )


def aggregate_plays_by_version(events: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate silver `events` into plays and mean watched percent per title version from `build_title_history`.

    Events count toward the version valid on their day, or the first version if they predate it. Events with
    no valid timestamp, or whose video never had a known title, are grouped under a null `version_no`. The
    range join is implemented by sorting a video's versions together with its daily totals, so its cost is
    bounded by the number of days, even for a high-traffic video.
    """
    daily_totals = (
        with_event_day(events)
        .groupBy("media_id", "day")
        .agg(
            count("*").alias("plays"),
            F.sum("watched_percent").alias("depth"),
            count("watched_percent").alias("rated"),
        )
    )
    version_starts = history.select(
        "*", when(col("version_no") > 1, col("valid_from")).alias("day")
    )
    active_version = F.max("version_no").over(
        Window.partitionBy("media_id").orderBy(asc_nulls_first("day"))
    )
    is_undated = col("day").isNull() & col("version_no").isNull()
    timeline = version_starts.unionByName(daily_totals, allowMissingColumns=True)
    versions = timeline.withColumn(
        "version_no", when(~is_undated, active_version)
    ).groupBy("media_id", "version_no")
    return versions.agg(
        *(F.max(name).alias(name) for name in ("title", "valid_from", "valid_to")),
        zero_if_null(F.sum("plays")).alias("plays"),
        try_divide(F.sum("depth"), F.sum("rated")).alias("avg_watched_pct"),
    )
