"""Rebuild the bronze, silver and gold layers from the landing zone.

Each layer is persisted before the next one is built from it. The landing zone is the single
source of truth, so a failed run is recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_and, col

from watchlake.jobs.releases import Release, has_gold, register_gold, write_release
from watchlake.lake import Lake
from watchlake.operators import bronze, gold, silver
from watchlake.operators.frames import lookup_join, with_timestamp
from watchlake.operators.star import StarSchema
from watchlake.schemas import BRONZE, BRONZE_PARTITIONS, EVENT_KEY
from watchlake.scratch import materialize
from watchlake.session import default_settings
from watchlake.sources import landing
from watchlake.sources.tables import (
    Day,
    empty_table,
    is_partitioned,
    read_or_empty,
    read_partitions,
    replace_partitions,
    write_table,
)

logger = logging.getLogger(__name__)


def refresh_all(
    spark: SparkSession,
    lake: Lake,
    run_time: datetime,
    mask_addresses: bool = False,
    database: str | None = None,
    allow_empty: bool = False,
) -> StarSchema:
    """Rebuild bronze, silver and the three gold tables, repoint the views in `database`, and return gold.

    A missing or empty landing zone gives empty results rather than an error. Since it usually indicates
    a misconfigured path, it only overwrites existing tables if `allow_empty` is set.
    """
    if not allow_empty and _would_erase_tables(spark, lake):
        if database and has_gold(spark, lake):
            register_gold(spark, lake, database)
        return gold.build_star(
            silver.conform(empty_table(spark, BRONZE)), mask_addresses
        )
    return write_layers(spark, lake, run_time, mask_addresses, database).publish()


def write_layers(
    spark: SparkSession,
    lake: Lake,
    run_time: datetime,
    mask_addresses: bool = False,
    database: str | None = None,
) -> Release:
    """Overwrite bronze and silver, and stage the gold tables as an unpublished release."""
    events, missing_fields = _overwrite_bronze(spark, lake, run_time)
    star = gold.build_star(
        refresh_silver(events.drop(*missing_fields), lake, run_time, timed=True),
        mask_addresses,
    )
    return write_release(star, lake, database)


def recover_legacy_plays(
    spark: SparkSession,
    lake: Lake,
    run_time: datetime,
    mask_addresses: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh that maps legacy field names to the current schema and applies no defaults.

    A regular refresh finds no visitor or timestamp in legacy events, so it deduplicates them to one play per video.
    Bronze keeps them unmodified. Returns the silver events whose source records all used the legacy schema.
    """
    if _would_erase_tables(spark, lake):
        return silver.build_silver(silver.conform(empty_table(spark, BRONZE)), run_time)
    migrated = bronze.migrate_legacy_fields(_overwrite_bronze(spark, lake, run_time)[0])
    events = refresh_silver(migrated, lake, run_time, timed=True)
    write_release(gold.build_star(events, mask_addresses), lake, database).publish()
    legacy_flags = migrated.groupBy(*silver.landed_event_key()).agg(
        bool_and("was_outdated").alias("recovered")
    )
    return lookup_join(events, legacy_flags.where("recovered"), EVENT_KEY, "left_semi")


def load_bronze(spark: SparkSession, lake: Lake, run_time: datetime) -> DataFrame:
    """Overwrite bronze with all events and fields from the landing zone, and return the valid events.

    As in `refresh_all`, a landing zone without events leaves an existing table unchanged.
    """
    if _would_erase_tables(spark, lake):
        return _filter_valid_events(empty_table(spark, BRONZE))
    events, _ = _overwrite_bronze(spark, lake, run_time)
    return events


def backfill_bronze(
    spark: SparkSession,
    lake: Lake,
    load_dates: Iterable[Day],
    run_time: datetime,
    anywhere: bool = False,
) -> None:
    """Backfill the given load dates into a Parquet bronze table.

    Only those dates' directories are listed, unless `anywhere` is set to search the whole landing zone.
    A date with no incoming events keeps its existing ones, and the same applies to corrupt file records.
    """
    with default_settings(spark, landing.small_file_settings(spark)):
        bronze_df = bronze.to_bronze_rows(
            _read_landing_records(spark, lake, load_dates, anywhere), run_time
        )
        replace_partitions(bronze_df, lake.bronze, BRONZE_PARTITIONS)


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the valid bronze events, whether loaded by a refresh, a backfill or the stream."""
    return _filter_valid_events(
        read_or_empty(spark, lake.bronze, BRONZE, lake.table_format)
    )


def read_bronze_loads(
    spark: SparkSession, lake: Lake, load_dates: Iterable[Day]
) -> DataFrame:
    """Read the events for `load_dates` from a Parquet bronze table, without listing other partitions."""
    events = _filter_valid_events(empty_table(spark, BRONZE))
    return read_partitions(
        spark,
        f"{lake.bronze}/verdict={bronze.VALID}",
        events.schema,
        "load_date",
        load_dates,
    )


def read_corrupt_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the path and raw content of files quarantined during the bronze load."""
    corrupt = read_or_empty(spark, lake.bronze, BRONZE, lake.table_format).where(
        col("verdict") == bronze.CORRUPT
    )
    return corrupt.select(
        col("source_file").alias("file_path"), col("corrupt_content").alias("content")
    )


def validate_documents(
    documents: DataFrame, valid_path: str, quarantine_path: str, run_time: datetime
) -> DataFrame:
    """Split raw files into a table of valid events and a quarantine table, and return each file's validation result."""
    validated = bronze.judge_documents(documents)
    write_table(
        _filter_valid_events(
            bronze.to_bronze_rows(bronze.explode_document_events(validated), run_time)
        ),
        valid_path,
    )
    results = materialize(bronze.verdicts(validated), "verdicts")
    write_table(
        results.where(col("verdict") == bronze.CORRUPT).select("file_path", "content"),
        quarantine_path,
    )
    return results.select("file_path", "verdict", "events")


def refresh_silver(
    landed: DataFrame, lake: Lake, run_time: datetime, timed: bool = False
) -> DataFrame:
    """Overwrite silver with the deduplicated events of `landed`, adding an `event_time` timestamp if `timed`."""
    silver_df = silver.build_silver(silver.conform(landed, run_time), run_time)
    if timed:
        silver_df = with_timestamp(silver_df, "captured_timestamp", "event_time")
    return write_table(silver_df, lake.silver, table_format=lake.table_format)


def write_gold_table(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Overwrite a gold table's data and schema, and return it as read back from storage."""
    return write_table(df, lake.gold_table(name), table_format=lake.table_format)


def _overwrite_bronze(
    spark: SparkSession, lake: Lake, run_time: datetime
) -> tuple[DataFrame, list[str]]:
    """Write bronze in one landing zone scan; return its events and the silver fields missing from all of them."""
    field_presence = Observation()
    with default_settings(spark, landing.small_file_settings(spark)):
        records = _read_landing_records(spark, lake).observe(
            field_presence, *silver.field_presence()
        )
        bronze_df = write_table(
            bronze.to_bronze_rows(records, run_time),
            lake.bronze,
            BRONZE_PARTITIONS,
            lake.table_format,
        )
    return _filter_valid_events(bronze_df), [
        name for name, is_present in field_presence.get.items() if not is_present
    ]


def _read_landing_records(
    spark: SparkSession,
    lake: Lake,
    load_dates: Iterable[Day] | None = None,
    anywhere: bool = False,
) -> DataFrame:
    documents = landing.read_documents(spark, lake.landing, load_dates, anywhere)
    return bronze.explode_document_records(bronze.judge_documents(documents))


def _filter_valid_events(df: DataFrame) -> DataFrame:
    return df.where(col("verdict") == bronze.VALID).drop("verdict", "corrupt_content")


def _would_erase_tables(spark: SparkSession, lake: Lake) -> bool:
    """Return whether the lake has existing tables but its landing zone has no events."""
    has_tables = is_partitioned(spark, lake.bronze) or has_gold(spark, lake)
    if (
        has_tables
        and _read_landing_records(spark, lake)
        .where(col("fields").isNotNull())
        .isEmpty()
    ):
        logger.warning(
            "no events in %s; the existing tables are left as they are", lake.landing
        )
        return True
    return False
