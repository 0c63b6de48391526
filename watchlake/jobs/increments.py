"""Incremental updates of bronze, silver and gold from new or changed loads.

A full refresh reads all history every time. An incremental update lists the landing zone but reads only
loads with new or changed files, which makes it the daily job for a large lake. Regardless of load order,
silver, the fact table and the visitor dimension contain the same rows as after a full refresh, except
that no default is applied to a field missing from every event.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from watchlake.jobs import medallion, merges, releases
from watchlake.lake import Lake
from watchlake.operators import gold
from watchlake.operators.frames import lookup_join
from watchlake.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT, GOLD_SCHEMAS
from watchlake.scratch import working_tables
from watchlake.sources import landing
from watchlake.sources.files import StoragePath
from watchlake.sources.merge_target import check_mergeable

logger = logging.getLogger(__name__)


@working_tables()
def update_tiers(
    spark: SparkSession, lake: Lake, run_time: datetime, mask_addresses: bool = False
) -> list[str | None]:
    """Merge pending loads into all layers and return their load dates. The first update processes every load.

    Files with no load date in their path form one load with date None. A load is marked as processed only
    after it is merged into gold, and every step is idempotent, so an interrupted update is safe to rerun.
    """
    _prepare_folders(spark, lake)
    # Store the marker files inside silver so that they are deleted along with the table they describe.
    markers_dir = StoragePath(spark, f"{lake.silver}/_loads")
    processed_markers = set(markers_dir.names())
    pending_loads = [
        load
        for load in landing.list_loads(spark, lake.landing)
        if load.mark not in processed_markers
    ]
    if not pending_loads:
        return []
    load_dates = [load.day for load in pending_loads]
    logger.info("updating %s from %d loads", lake.root, len(load_dates))

    medallion.backfill_bronze(
        spark,
        lake,
        load_dates,
        run_time,
        anywhere=any(load.scattered for load in pending_loads),
    )
    bronze_df = medallion.read_bronze_loads(spark, lake, load_dates)
    merged_events = merges.merge_into_silver(bronze_df, lake.silver)
    merges.merge_into_media(bronze_df, lake.gold_table(DIM_MEDIA))
    # Events with the same timestamp share a date, so these partitions cover every tie this load can affect.
    affected_partitions_df = merges.get_silver_table(spark, lake.silver).read_days(
        merged_events.days
    )
    latest_visitors_df = gold.get_latest_visitor_records(
        lookup_join(
            affected_partitions_df,
            merged_events.rows.select("visitor_id").distinct(),
            "visitor_id",
            "left_semi",
        )
    )
    merges.merge_sightings(
        (
            gold.mask_addresses(latest_visitors_df)
            if mask_addresses
            else latest_visitors_df
        ),
        lake.gold_table(DIM_VISITOR),
    )
    merges.follow_silver_in_fact(merged_events.rows, lake.gold_table(FACT_ENGAGEMENT))

    for load in pending_loads:
        (markers_dir / load.mark).touch()
    return load_dates


def _prepare_folders(spark: SparkSession, lake: Lake) -> None:
    """Reject incompatible table layouts and create directories so that a new lake starts with empty tables."""
    if lake.table_format != "parquet":
        raise ValueError("only Parquet tables can be updated load by load")
    if releases.resolve_table_path(spark, lake, FACT_ENGAGEMENT) != lake.gold_table(
        FACT_ENGAGEMENT
    ):
        raise ValueError(
            f"{lake.gold} holds rebuilt tables, which would hide the updated ones; use a new lake"
        )
    for path in (lake.silver, *map(lake.gold_table, GOLD_SCHEMAS)):
        check_mergeable(spark, path)
        StoragePath(spark, path).make_folder()
