"""Ingestion state. Both tables are append-only, so an interrupted run cannot corrupt saved progress."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchlake.functions.times import format_iso_timestamp, parse_instant
from watchlake.lake import Lake
from watchlake.schemas import EPOCH_TEXT, INGEST_MARKS
from watchlake.sources.tables import append_rows, read_or_empty

_CHECKPOINT = "last_successful_ingestion"


def read_checkpoint(spark: SparkSession, lake: Lake) -> str:
    """Return the timestamp string of the latest successful ingestion, or the epoch if there is none."""
    checkpoints = read_or_empty(spark, lake.ingest_checkpoint, f"{_CHECKPOINT} string")
    latest = checkpoints.orderBy(parse_instant(col(_CHECKPOINT)).desc()).first()
    return latest[_CHECKPOINT] if latest else EPOCH_TEXT


def save_checkpoint(spark: SparkSession, lake: Lake, moment: datetime) -> None:
    """Record that every video has been ingested up to `moment`."""
    checkpoint = spark.range(1, numPartitions=1).select(
        lit(format_iso_timestamp(moment)).alias(_CHECKPOINT)
    )
    append_rows(checkpoint, lake.ingest_checkpoint)


def read_high_water_marks(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all saved (`media_id`, `high_water_mark`) rows. A video's effective high-water mark is its maximum."""
    return read_or_empty(spark, lake.ingest_marks, INGEST_MARKS)


def append_marks(marks: DataFrame, lake: Lake, column: str = "high_water_mark") -> None:
    """Append each row's `column` value as a high-water mark for its video."""
    append_rows(
        marks.select("media_id", col(column).alias("high_water_mark")),
        lake.ingest_marks,
    )
