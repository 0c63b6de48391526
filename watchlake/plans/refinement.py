"""Full rebuilds of the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchlake.functions.values import finite_number
from watchlake.jobs import daily, medallion, publish
from watchlake.operators import bronze, gold, integrity, silver
from watchlake.plans.dataset import (
    FILES_RUN_TIME,
    POLL_RUN_TIME,
    create_lake_with_files,
    landing_events,
    generate_database_name,
    create_lake,
    read_stored_star,
)
from watchlake.plans.ingestion import LAST_INGESTION
from watchlake.schemas import (
    DIM_MEDIA,
    DIM_VISITOR,
    EVENT_KEY,
    FACT_ENGAGEMENT,
    LANDED_FIELDS,
    LANDING_EVENTS,
)
from watchlake.scratch import materialize, new_scratch_dir
from watchlake.sources import landing, state
from watchlake.sources.polling import read_poll
from watchlake.sources.tables import read_dataset_table


def daily_run(
    spark: SparkSession,
    data_dir: str,
    checkpoint: datetime = LAST_INGESTION,
    run_time: datetime = POLL_RUN_TIME,
) -> DataFrame:
    """Ingest an API poll on top of the landed history, rebuild and register all layers, and return the daily trend."""
    lake = create_lake(spark)
    landing.append_events(landing_events(spark, data_dir), lake.landing)
    state.save_checkpoint(spark, lake, checkpoint)
    return daily.run_day(
        read_poll(spark, data_dir), lake, generate_database_name(), run_time
    )


def medallion_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Rebuild all five tables from the raw landing files, and return the written fact table."""
    return medallion.refresh_all(
        spark, create_lake_with_files(spark, data_dir), run_time
    ).plays()


def gold_switchover(
    spark: SparkSession, data_dir: str, run_time: datetime = POLL_RUN_TIME
) -> DataFrame:
    """Summarise the catalog tables during and after a refresh, and after an empty source is rejected, then allowed."""
    lake = create_lake(spark)
    database = generate_database_name()

    def snapshot_catalog(stage: str) -> DataFrame:
        summary = integrity.summarize_star(publish.registered_star(spark, database))
        return materialize(summary.select(lit(stage).alias("stage"), "*"), "stage")

    publish.publish_gold(read_stored_star(spark, data_dir), lake, database)
    landing.append_events(landing_events(spark, data_dir), lake.landing)
    release = medallion.write_layers(spark, lake, run_time, database=database)
    snapshots = [snapshot_catalog("during")]
    release.publish()
    snapshots.append(snapshot_catalog("after"))
    empty_source_lake = replace(lake, landing_zone=new_scratch_dir(spark, "no-events"))
    for stage, allow_empty in (("empty", False), ("emptied", True)):
        medallion.refresh_all(
            spark,
            empty_source_lake,
            run_time,
            database=database,
            allow_empty=allow_empty,
        )
        snapshots.append(snapshot_catalog(stage))
    return reduce(DataFrame.union, snapshots)


def outdated_play_recovery(
    spark: SparkSession, data_dir: str, run_time: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Migrate legacy-schema events, rebuild silver and gold, and return the recovered plays."""
    recovered = medallion.recover_legacy_plays(
        spark, create_lake_with_files(spark, data_dir), run_time
    )
    return recovered.select(
        *EVENT_KEY, "title", "ip_address", "country", "watched_percent"
    )


def bronze_load(
    spark: SparkSession, data_dir: str, run_time: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Load the raw landing files into bronze, and return the main event fields."""
    bronze_df = medallion.load_bronze(
        spark, create_lake_with_files(spark, data_dir), run_time
    )
    string_columns = [*LANDED_FIELDS, "visitor_id", "embed_url"]
    events = bronze.bronze_to_landed(
        bronze_df, f"{LANDING_EVENTS}, visitor_id string, bronze_ingested_at timestamp"
    )
    projected = events.select(
        *string_columns,
        col("device.platform").alias("device_platform"),
        "bronze_ingested_at",
    )
    return projected.withColumn("percent_viewed", finite_number(col("percent_viewed")))


def quarantine_corrupt(
    spark: SparkSession, data_dir: str, run_time: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Write the events from valid files, quarantine corrupt files, and return each file's validation result."""
    documents = read_dataset_table(spark, data_dir, "landing_files")
    return medallion.validate_documents(
        documents,
        new_scratch_dir(spark, "valid"),
        new_scratch_dir(spark, "corrupt"),
        run_time,
    )


def default_missing_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = FILES_RUN_TIME
) -> DataFrame:
    """Conform each load's events to the silver schema, using defaults for fields missing from the entire load."""
    events = bronze.explode_document_events(
        bronze.judge_documents(read_dataset_table(spark, data_dir, "landing_files"))
    )
    return silver.conform_by_load(events, run_time)


def silver_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = POLL_RUN_TIME
) -> DataFrame:
    """Rebuild silver, deduplicated to one row per landed event."""
    return medallion.refresh_silver(
        landing_events(spark, data_dir), create_lake(spark), run_time
    )


def dim_media_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the media dimension from the landed events."""
    dim_media = gold.build_media_dimension(
        silver.conform(landing_events(spark, data_dir))
    )
    return medallion.write_gold_table(dim_media, create_lake(spark), DIM_MEDIA)


def dim_visitor_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the visitor dimension from the landed events."""
    dim_visitor = gold.build_visitor_dimension(
        silver.conform(landing_events(spark, data_dir))
    )
    return medallion.write_gold_table(dim_visitor, create_lake(spark), DIM_VISITOR)


def fact_engagement_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the engagement fact table from the landed events."""
    fact = gold.build_engagement_fact(
        silver.get_latest_watch_percents(landing_events(spark, data_dir))
    )
    return medallion.write_gold_table(fact, create_lake(spark), FACT_ENGAGEMENT)


def mask_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the visitor dimension with masked IP addresses."""
    masked_visitors = gold.mask_addresses(
        read_dataset_table(spark, data_dir, "stored_visitors")
    )
    return medallion.write_gold_table(masked_visitors, create_lake(spark), DIM_VISITOR)


def register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored star schema tables in the catalog with their declared types, and describe them via SQL."""
    database = generate_database_name()
    publish.publish_gold(
        read_stored_star(spark, data_dir), create_lake(spark), database
    )
    return publish.describe_gold(spark, database)
