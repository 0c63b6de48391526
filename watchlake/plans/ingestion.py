"""Queries for ingesting API responses into the landing zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchlake.functions.values import finite_number
from watchlake.jobs import ingest
from watchlake.operators import marks, paging, titles
from watchlake.plans.dataset import POLL_RUN_TIME, landing_events, create_lake
from watchlake.schemas import LANDED_FIELDS
from watchlake.sources import landing, state
from watchlake.sources.polling import read_poll
from watchlake.sources.tables import read_dataset_table

LAST_INGESTION = datetime(2024, 4, 24, tzinfo=timezone.utc)


def api_ingest(
    spark: SparkSession,
    data_dir: str,
    checkpoint: datetime = LAST_INGESTION,
    run_time: datetime = POLL_RUN_TIME,
) -> DataFrame:
    """Run daily ingestion from a single global checkpoint and return the landed events."""
    lake = create_lake(spark)
    state.save_checkpoint(spark, lake, checkpoint)
    ingest.ingest_since_checkpoint(read_poll(spark, data_dir), lake, run_time)
    events = landing.read_events(spark, lake.landing).select(
        *LANDED_FIELDS, "load_date"
    )
    return events.withColumn("percent_viewed", finite_number(col("percent_viewed")))


def incremental_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = POLL_RUN_TIME
) -> DataFrame:
    """Run incremental ingestion with per-video watermarks and return a summary for each video."""
    lake = create_lake(spark)
    state.append_marks(read_dataset_table(spark, data_dir, "ingest_marks"), lake)
    return ingest.ingest_since_marks(read_poll(spark, data_dir), lake, run_time)


def recover_ingest_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover watermarks from the landing zone, e.g. after a run that failed before saving them."""
    lake = create_lake(spark)
    state.append_marks(read_dataset_table(spark, data_dir, "ingest_marks"), lake)
    return ingest.recover_watermarks(
        read_dataset_table(spark, data_dir, "tracked_media"),
        landing_events(spark, data_dir),
        lake,
    )


def paged_events_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events reached by paginating the events API for the tracked videos."""
    responses = read_dataset_table(spark, data_dir, "api_pages")
    return paging.get_paginated_events(
        paging.paginate(
            read_dataset_table(spark, data_dir, "tracked_media"), responses
        ),
        responses,
    )


def paging_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pagination progress and the stop reason for each tracked video."""
    tracked_media = read_dataset_table(spark, data_dir, "tracked_media")
    return paging.summarize_pagination(
        paging.paginate(tracked_media, read_dataset_table(spark, data_dir, "api_pages"))
    )


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid recorded response with its rejection reason and truncated body."""
    _, rejected = paging.split_responses(
        read_dataset_table(spark, data_dir, "api_pages")
    )
    return rejected


def media_metadata_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked video's title from its latest metadata response."""
    tracked_media = read_dataset_table(spark, data_dir, "tracked_media")
    return titles.get_tracked_titles(
        tracked_media, read_dataset_table(spark, data_dir, "media_replies")
    )


def attach_media_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the titles on landed events to fix failed lookups and pick up renames."""
    refreshed_events = titles.refresh_titles(
        landing_events(spark, data_dir),
        read_dataset_table(spark, data_dir, "media_replies"),
    )
    return refreshed_events.select(
        "target_media_id",
        "visitor_key",
        "received_at",
        "extracted_at",
        "media_name",
        "changed",
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed events that are newer than their video's saved watermark."""
    watermarks = read_dataset_table(spark, data_dir, "ingest_marks")
    new_events = marks.filter_after_watermarks(
        landing_events(spark, data_dir), watermarks, "target_media_id"
    )
    return new_events.select(
        "target_media_id",
        "visitor_key",
        "received_at",
        "created_at",
        "extracted_at",
        "event_time",
        "mark",
    )


def landing_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events to a JSON landing zone and read them back."""
    lake = create_lake(spark)
    landing.append_events(landing_events(spark, data_dir), lake.landing)
    platform = col("device.platform").alias("device_platform")
    return landing.read_events(spark, lake.landing).select(
        "load_date", *LANDED_FIELDS, "embed_url", platform
    )
