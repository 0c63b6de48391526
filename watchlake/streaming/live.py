"""Start streaming jobs that read from a lake's landing zone."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchlake.jobs import publish
from watchlake.lake import Lake
from watchlake.schemas import DIM_MEDIA
from watchlake.scratch import materialize
from watchlake.streaming import intake, totals, visitors
from watchlake.streaming.runner import Trigger

_EVENT_ONLY_STREAMS = {
    "silver": intake.start_silver_dedup,
    totals.DAILY_TREND.name: totals.start_daily_trend,
    visitors.VISITOR_LOYALTY.name: visitors.start_visitor_loyalty,
    visitors.VIEWING_SESSIONS.name: visitors.start_viewing_sessions,
}
TABLES = ("bronze", *_EVENT_ONLY_STREAMS, totals.VIDEO_PERFORMANCE.name)


def start_from_landing(
    spark: SparkSession, lake: Lake, table_name: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start the stream that maintains `table_name`, which must be one of `TABLES`."""
    if table_name == "bronze":
        return intake.start_bronze_append(spark, lake, trigger)
    landed = intake.read_landing_stream(spark, lake.landing)
    if table_name == totals.VIDEO_PERFORMANCE.name:
        # Snapshot the dimension, because batch jobs overwrite its files while the stream runs.
        media = materialize(
            publish.read_gold_table(spark, lake, DIM_MEDIA),
            "titles",
            landed.sparkSession,
        )
        return totals.start_video_performance(landed, media, lake, trigger)
    return _EVENT_ONLY_STREAMS[table_name](landed, lake, trigger)
