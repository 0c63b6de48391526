"""Incremental event filtering using a global checkpoint or per-video watermarks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_micros, when

from watchlake.functions.times import parse_instant, shift_timestamp
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import lookup_join, with_column_no_pushdown
from watchlake.schemas import EPOCH_TEXT


def event_time_text() -> Column:
    """Return `received_at`, or `created_at` if it is null. Unparseable values do not trigger the fallback."""
    return coalesce("received_at", "created_at")


def recency_as_text(time_text: Column) -> Column:
    """Return the recency sort key that matches `filter_after_checkpoint_text`."""
    return time_text


def recency_as_instant(time_text: Column) -> Column:
    """Return the recency sort key that matches `filter_after_checkpoint_timestamp` and `filter_after_watermarks`.

    Unparseable timestamps rank as the most recent.
    """
    return coalesce(unix_micros(parse_instant(time_text)), lit(2**63 - 1))


def _coalesce_to_epoch(watermark: Column) -> Column:
    return coalesce(watermark, lit(EPOCH_TEXT).cast("timestamp"))


def filter_after_checkpoint_text(events: DataFrame, checkpoint: str) -> DataFrame:
    """Keep events whose timestamp string sorts lexicographically after the checkpoint.

    Unlike in `filter_after_watermarks`, UTC offsets are not applied.
    """
    return events.where(event_time_text() > checkpoint)


def filter_after_checkpoint_timestamp(events: DataFrame, checkpoint: str) -> DataFrame:
    """Keep events whose parsed `event_time` is after the checkpoint, and those with an unparseable timestamp."""
    return _with_event_time(events).where(
        col("event_time").isNull()
        | (col("event_time") > parse_instant(lit(checkpoint)))
    )


def _with_event_time(events: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        events.where(event_time_text().isNotNull()),
        "event_time",
        parse_instant(event_time_text()),
    )


def get_current_watermarks(saved_watermarks: DataFrame) -> DataFrame:
    """Return the maximum saved watermark per video as (`media_id`, `mark`)."""
    return saved_watermarks.groupBy("media_id").agg(
        F.max("high_water_mark").alias("mark")
    )


def filter_after_watermarks(
    events: DataFrame,
    saved_watermarks: DataFrame,
    media_column: str = "media_id",
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Keep events strictly after their video's watermark minus `lookback`, adding `event_time` and the `mark` used.

    A missing watermark defaults to the epoch. Events with an unparseable timestamp are kept because
    they may be new. Events with no timestamp are dropped.
    """
    watermarks = get_current_watermarks(saved_watermarks).withColumnRenamed(
        "media_id", media_column
    )
    return (
        lookup_join(_with_event_time(events), watermarks, media_column)
        .withColumn("mark", _coalesce_to_epoch(shift_timestamp(col("mark"), -lookback)))
        .where(col("event_time").isNull() | (col("event_time") > col("mark")))
    )


def advance_watermarks(
    pagination_summary: DataFrame,
    ingested_events: DataFrame,
    saved_watermarks: DataFrame,
) -> DataFrame:
    """Return each polled video's old and new watermark, based on the `event_time` of the run's `ingested_events`.

    The watermark does not advance if pagination hit a failed page, so unread events are fetched on the next run.
    """
    progress = ingested_events.groupBy("media_id").agg(
        count("*").alias("landed"), F.max("event_time").alias("latest")
    )
    failed = col("stop_reason") == "bad"
    return (
        pagination_summary.join(
            get_current_watermarks(saved_watermarks), "media_id", "left"
        )
        .join(progress, "media_id", "left")
        .select(
            "media_id",
            col("mark").alias("old_mark"),
            zero_if_null("landed").alias("landed"),
            failed.alias("failed"),
            when(failed, col("mark"))
            .otherwise(greatest("mark", "latest"))
            .alias("new_mark"),
        )
    )


def marks_from_landed(
    tracked: DataFrame, raw_events: DataFrame, saved_watermarks: DataFrame
) -> DataFrame:
    """Return each tracked video's saved watermark, latest event time in the landing zone, and the later of the two."""
    max_event_times = raw_events.groupBy(col("target_media_id").alias("media_id")).agg(
        F.max(parse_instant(event_time_text())).alias("landed_until")
    )
    return (
        tracked.select("media_id")
        .distinct()
        .join(get_current_watermarks(saved_watermarks), "media_id", "left")
        .join(max_event_times, "media_id", "left")
        .select(
            "media_id",
            _coalesce_to_epoch(col("mark")).alias("saved_mark"),
            "landed_until",
        )
        .withColumn("new_mark", greatest("saved_mark", "landed_until"))
        .withColumn("advanced", col("new_mark") > col("saved_mark"))
    )
