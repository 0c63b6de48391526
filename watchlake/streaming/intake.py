"""Exactly-once streaming ingestion into the landing sink, bronze and silver.

Each stream must be the only writer to its tables, so use a lake that no batch job rebuilds or updates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from watchlake.lake import Lake
from watchlake.operators import bronze, paging, silver, titles
from watchlake.schemas import BRONZE_PARTITIONS, EVENT_KEY, LANDED_FIELDS
from watchlake.session import session_with_defaults
from watchlake.sources import landing, small_files
from watchlake.sources.files import StoragePath
from watchlake.sources.tables import write_batch
from watchlake.streaming.deliveries import deduplicate_keys
from watchlake.streaming.runner import (
    Trigger,
    run_periodically,
    build_checkpointed_writer,
    with_materialized_batch,
    start_stream,
)

# Explicit schemas for reading these two tables before the first batch has been written.
STREAMED_EVENTS = (
    "request_id bigint, event_no int, target_media_id string, media_name string, visitor_key string, ip string, "
    "country string, received_at string, created_at string, percent_viewed double, extracted_at timestamp"
)
SILVER = (
    "media_id string, visitor_id string, captured_timestamp string, surrogate_key string, title string, "
    "ip_address string, country string, watched_percent double"
)


def read_landing_stream(spark: SparkSession, zone: str) -> DataFrame:
    """Stream events from valid landing zone files, as input to the silver and audience streams."""
    events = bronze.explode_document_events(
        bronze.judge_documents(landing.stream_documents(spark, zone))
    )
    return bronze.to_bronze_rows(events).select(*LANDED_FIELDS)


def start_api_events(
    replies: DataFrame, media_replies: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Append events and their ingestion metadata to `lake.streamed_events`, quarantining invalid responses."""
    latest_titles = titles.get_latest_titles(media_replies)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata_cols = [
            col("media_id").alias("target_media_id"),
            col("fetched_at").alias("extracted_at"),
            "media_name",
        ]
        events = paging.explode_response_events(
            titles.with_titles(paging.filter_accepted(batch), latest_titles),
            "request_id",
            *metadata_cols,
        )
        write_batch(
            events.select("request_id", "event_no", *LANDED_FIELDS),
            lake.streamed_events,
            batch_id,
        )
        write_batch(paging.filter_rejected(batch), lake.rejected_replies, batch_id)

    validated = paging.judge_replies(replies).withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    )
    return start_stream(
        validated,
        with_materialized_batch(process_batch, replies.sparkSession),
        lake.stream_state("api_events"),
        trigger,
    )


def start_bronze_append(
    spark: SparkSession, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Append events from new landing files to bronze with their `source_file`, quarantining corrupt files.

    Executors discover new page files and record them in an arrivals table stored with the checkpoint. Falls back
    to Spark's built-in file listing if the checkpoint was created without that table or Arrow cannot open the zone.
    """
    checkpoint = StoragePath(spark, lake.stream_state("bronze"))
    arrivals_path = checkpoint / "arrivals"

    def start_query(documents: DataFrame) -> StreamingQuery:
        records = bronze.explode_document_records(bronze.judge_documents(documents))
        writer = build_checkpointed_writer(
            bronze.to_bronze_rows(records), str(checkpoint), trigger
        )
        return writer.start(lake.bronze, "parquet", partitionBy=BRONZE_PARTITIONS)

    checkpoint_uses_spark_listing = (
        checkpoint / "sources"
    ).exists() and not arrivals_path.exists()
    if checkpoint_uses_spark_listing or not small_files.is_supported(
        spark, lake.landing
    ):
        return start_query(landing.stream_documents(spark, lake.landing))
    discover_files = partial(
        landing.note_arrivals,
        session_with_defaults(spark, {}),
        lake.landing,
        str(arrivals_path),
    )
    discover_files()
    query = start_query(
        landing.stream_documents(spark, lake.landing, arrivals=str(arrivals_path))
    )
    run_periodically(discover_files, query, trigger, spark)
    return query


def start_silver_dedup(
    landed: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Deduplicate events and append each to silver on first arrival. Only event keys are kept in the state store."""
    events = silver.conform(landed).drop("extracted_at")
    max_values = F.max(struct(*events.drop(*EVENT_KEY).columns)).alias("values")

    def append_new_events(batch: DataFrame, batch_id: int) -> None:
        new_events = (
            batch.groupBy(*EVENT_KEY)
            .agg(max_values, bool_or("is_new").alias("is_new"))
            .where("is_new")
        )
        write_batch(
            silver.with_surrogate_key(new_events.select(*EVENT_KEY, "values.*")),
            lake.silver,
            batch_id,
        )

    new_keys = deduplicate_keys(events.select(*EVENT_KEY)).withColumn(
        "is_new", lit(True)
    )
    events_and_new_keys = events.unionByName(new_keys, allowMissingColumns=True)
    return start_stream(
        events_and_new_keys, append_new_events, lake.stream_state("silver"), trigger
    )
