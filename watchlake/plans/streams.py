"""Replay a dataset's history through the streaming jobs and return each job's final table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from watchlake.functions.values import finite_number
from watchlake.jobs import medallion
from watchlake.lake import Lake
from watchlake.operators.frames import split_by_range
from watchlake.plans.dataset import BATCHES, read_landed_batches, create_lake
from watchlake.schemas import LANDED_FIELDS
from watchlake.scratch import new_scratch_dir
from watchlake.sources.archive import restore_files
from watchlake.sources.tables import read_dataset_table, read_or_empty
from watchlake.streaming import intake, totals, visitors
from watchlake.streaming.replay import replay

# The deduplication key for landed events, and the key plus the fields needed to pick the latest percent viewed.
_KEY_FIELDS = ("target_media_id", "visitor_key", "received_at")
_PERCENT_FIELDS = (*_KEY_FIELDS, "extracted_at", "percent_viewed")


def bronze_append_lineage(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Append raw files to bronze as they arrive, recording each row's source file."""
    lake = create_lake(spark)
    files = read_dataset_table(spark, data_dir, "landing_files").withColumn(
        "arrival", unix_seconds("modified_at")
    )
    for batch in split_by_range(files, "arrival", batches):
        restore_files(batch, lake.landing)
        intake.start_bronze_append(spark, lake).awaitTermination()
    events = medallion.read_bronze(spark, lake).select(
        "source_file", "load_date", *LANDED_FIELDS
    )
    return events.withColumn("percent_viewed", finite_number(col("percent_viewed")))


def stream_api_events(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Parse a stream of API responses into events with ingestion metadata, quarantining invalid responses."""
    lake = create_lake(spark)
    media_responses = read_dataset_table(spark, data_dir, "media_replies")
    input_batches = split_by_range(
        read_dataset_table(spark, data_dir, "api_pages"), "request_id", batches
    )
    replay(
        input_batches,
        new_scratch_dir(spark, "inbox"),
        lambda responses: intake.start_api_events(responses, media_responses, lake),
    )
    return read_or_empty(spark, lake.streamed_events, intake.STREAMED_EVENTS)


def stream_silver_dedup(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate the stream of landed events into silver."""
    lake = _replay_loads(
        spark, data_dir, batches, LANDED_FIELDS, intake.start_silver_dedup
    )
    return read_or_empty(spark, lake.silver, intake.SILVER)


def stream_daily_trend(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally aggregate daily plays and unique visitors from the stream of landed events."""
    lake = _replay_loads(
        spark, data_dir, batches, _KEY_FIELDS, totals.start_daily_trend
    )
    return totals.DAILY_TREND.read(spark, lake)


def stream_video_performance(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally aggregate plays and watch depth per title, accounting for updated events."""
    media = read_dataset_table(spark, data_dir, "stored_media")

    def start(events: DataFrame, lake: Lake) -> StreamingQuery:
        return totals.start_video_performance(events, media, lake)

    return totals.VIDEO_PERFORMANCE.read(
        spark, _replay_loads(spark, data_dir, batches, _PERCENT_FIELDS, start)
    )


def stream_visitor_loyalty(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Track when each one-time viewer became a returning viewer."""
    lake = _replay_loads(
        spark, data_dir, batches, _KEY_FIELDS, visitors.start_visitor_loyalty
    )
    return visitors.VISITOR_LOYALTY.read(spark, lake)


def stream_viewing_sessions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Build viewing sessions, extending and merging them as late events arrive."""
    lake = _replay_loads(
        spark, data_dir, batches, _KEY_FIELDS, visitors.start_viewing_sessions
    )
    return visitors.VIEWING_SESSIONS.read(spark, lake)


def _replay_loads(
    spark: SparkSession,
    data_dir: str,
    batches: int,
    fields: Sequence[str],
    start: Callable[[DataFrame, Lake], StreamingQuery],
) -> Lake:
    """Stream the `fields` of all landed events through a job, and return the new lake that it wrote to."""
    lake = create_lake(spark)
    input_batches = (
        batch.select(*fields) for batch in read_landed_batches(spark, data_dir, batches)
    )
    replay(
        input_batches,
        new_scratch_dir(spark, "inbox"),
        lambda events: start(events, lake),
    )
    return lake
