"""Incremental table maintenance without full rebuilds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.times import date_range, extract_load_date
from watchlake.jobs import increments, medallion, merges
from watchlake.operators import bronze, titles
from watchlake.operators.frames import split_by_range
from watchlake.plans.dataset import (
    BATCHES,
    FILES_RUN_TIME,
    POLL_RUN_TIME,
    create_lake_with_files,
    read_landed_batches,
    landing_events,
    create_lake,
)
from watchlake.schemas import (
    BRONZE_PARTITIONS,
    DIM_MEDIA,
    DIM_VISITOR,
    FACT_ENGAGEMENT,
    GOLD_SCHEMAS,
)
from watchlake.sources.archive import restore_files
from watchlake.sources.tables import (
    cluster_for_write,
    read_dataset_table,
    read_or_empty,
    write_table,
)


def load_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 4, 30),
    last: date = date(2024, 5, 10),
) -> DataFrame:
    """Seed bronze with the landed events, backfill a load date range from raw files, and summarise each load date."""
    lake = create_lake_with_files(spark, data_dir)
    history = bronze.landed_to_bronze(landing_events(spark, data_dir), POLL_RUN_TIME)
    write_table(cluster_for_write(history, "load_date"), lake.bronze, BRONZE_PARTITIONS)
    medallion.backfill_bronze(spark, lake, date_range(first, last), FILES_RUN_TIME)
    return bronze.summarize_loads(medallion.read_bronze(spark, lake))


def incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally refresh all layers after each batch of raw files lands, and return the final fact table."""
    lake = create_lake(spark)
    files = read_dataset_table(spark, data_dir, "landing_files").withColumn(
        "load_date", extract_load_date("file_path")
    )
    for batch in split_by_range(files, "load_date", batches):
        restore_files(batch, lake.landing)
        increments.update_tiers(spark, lake, FILES_RUN_TIME)
    return read_or_empty(
        spark, lake.gold_table(FACT_ENGAGEMENT), GOLD_SCHEMAS[FACT_ENGAGEMENT]
    )


def silver_upsert(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert each batch of landed events into an initially empty silver table, and return the final table."""
    lake = create_lake(spark)
    for batch in read_landed_batches(spark, data_dir, batches):
        merges.merge_into_silver(batch, lake.silver)
    return merges.get_silver_table(spark, lake.silver).read().drop("day", "bucket")


def daily_rollup_merge(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Merge each batch into a rollup by day and video, and return the final rollup."""
    lake = create_lake(spark)
    ledger_path = lake.gold_table("daily_rollup_ledger")
    rollup_path = lake.gold_table("daily_rollup")
    for batch in read_landed_batches(spark, data_dir, batches):
        merges.merge_into_daily_rollup(batch, ledger_path, rollup_path)
    return merges.read_daily_rollup(spark, rollup_path)


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed events into the stored fact table, and return each play with its merge outcome."""
    path = create_lake(spark).gold_table(FACT_ENGAGEMENT)
    merges.initialize_fact_table(
        read_dataset_table(spark, data_dir, "stored_plays"), path
    )
    return merges.merge_into_fact(landing_events(spark, data_dir), path)


def dim_media_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the media dimension, updating existing videos to their latest non-placeholder title."""
    path = create_lake(spark).gold_table(DIM_MEDIA)
    merges.start_media(read_dataset_table(spark, data_dir, "stored_media"), path)
    return merges.merge_into_media(landing_events(spark, data_dir), path)


def dim_visitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the visitor dimension, updating existing visitors to their latest IP address and country."""
    path = create_lake(spark).gold_table(DIM_VISITOR)
    merges.start_visitors(read_dataset_table(spark, data_dir, "stored_visitors"), path)
    return merges.merge_into_visitors(landing_events(spark, data_dir), path)


def media_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each video's title history as an SCD Type 2 table."""
    history = titles.build_title_history(landing_events(spark, data_dir))
    return medallion.write_gold_table(
        history, create_lake(spark), "media_title_history"
    )
