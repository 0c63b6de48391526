"""Incrementally merge a batch into an existing table instead of rebuilding it.

Write volume scales with the batch: events are stored in keyed tables, and the visitor dimension, which
grows with the events, in a change log. Only the media dimension is fully rewritten. Replaying a batch
changes no event, title or IP address.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from watchlake.functions.values import surrogate_key
from watchlake.operators import gold, silver
from watchlake.operators.frames import (
    deduplicate_by_max,
    lookup_join,
    filter_not_null,
    with_timestamp,
)
from watchlake.operators.metrics import avg_watched_pct, unique_visitors
from watchlake.schemas import EVENT_KEY, FACT_ENGAGEMENT, GOLD_SCHEMAS
from watchlake.scratch import materialize, working_tables
from watchlake.sources.change_log import VERSION, ChangeLog
from watchlake.sources.keyed_table import KeyedTable, MergeResult
from watchlake.sources.merge_target import MergeTarget
from watchlake.sources.tables import read_or_empty

_EVENT = "media_id string, visitor_id string, captured_timestamp string"
_COPY = "extracted_at string, watched_percent double"

SILVER = f"{_EVENT}, surrogate_key string, {_COPY}, title string, ip_address string, country string, day date"
# Per-event state that the rollup needs to distinguish late-arriving events from updates.
EVENT_LEDGER = f"{_EVENT}, {_COPY}, day date"
DAILY_ROLLUP = "day date, media_id string, plays bigint, unique_visitors bigint, avg_watched_pct double"

# FACT stores the raw timestamp string in `date`; TIMED_FACT stores it alongside the parsed timestamp.
FACT = f"{GOLD_SCHEMAS[FACT_ENGAGEMENT].replace('date timestamp', 'date string')}, day date"
TIMED_FACT = f"{GOLD_SCHEMAS[FACT_ENGAGEMENT]}, captured_timestamp string, day date"
MEDIA = "media_id string, title string, channel string, created_at timestamp, is_new boolean, titled_at string"
VISITORS = "visitor_id string, ip_address string, country string, outcome string, seen_at timestamp"


def get_silver_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the incrementally merged silver table at `path`."""
    return KeyedTable(
        spark,
        path,
        SILVER,
        EVENT_KEY,
        derived={"surrogate_key": surrogate_key(*EVENT_KEY)},
    )


def merge_into_silver(landed: DataFrame, path: str) -> MergeResult:
    """Upsert a batch of events into silver, replacing existing events only with later extractions."""
    events = silver.with_event_day(silver.deduplicate_events(silver.conform(landed)))
    order_columns = [
        "extracted_at",
        "watched_percent",
        "title",
        "ip_address",
        "country",
    ]
    return get_silver_table(landed.sparkSession, path).merge(
        events, order_columns, operator.gt
    )


@working_tables()
def merge_into_daily_rollup(
    landed: DataFrame, ledger_path: str, rollup_path: str
) -> None:
    """Upsert a batch's dated events into a narrow ledger, then recompute the rollup for the affected days and videos.

    Distinct counts and updated percentages are not additive, so the affected rows are
    re-aggregated. This also makes the job idempotent.
    """
    spark = landed.sparkSession
    key = ["day", "media_id"]
    ledger = KeyedTable(spark, ledger_path, EVENT_LEDGER, EVENT_KEY)
    dated_events = filter_not_null(
        silver.with_event_day(silver.get_latest_watch_percents(landed)), "day"
    )
    merge_result = ledger.merge(
        dated_events, ["extracted_at", "watched_percent"], operator.gt
    )
    events = lookup_join(
        ledger.read_days(merge_result.days),
        merge_result.rows.select(*key).distinct(),
        key,
        "left_semi",
    )
    rollup = events.groupBy(*key).agg(
        count("*").alias("plays"), unique_visitors(), avg_watched_pct()
    )
    KeyedTable(spark, rollup_path, DAILY_ROLLUP, key, buckets=1).merge(
        rollup, rollup.drop(*key).columns
    )


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read the rollup that `merge_into_daily_rollup` maintains at `path`."""
    return read_or_empty(spark, path, DAILY_ROLLUP)


def initialize_fact_table(plays: DataFrame, path: str) -> None:
    """Initialize an incremental fact table from plays whose `date` is the raw timestamp string used in the merge key."""
    KeyedTable(plays.sparkSession, path, FACT, gold.PLAY_KEY).create(
        silver.with_event_day(plays, "date")
    )


def merge_into_fact(landed: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of plays into the fact table; return all plays with their `outcome` for this merge."""
    table = KeyedTable(landed.sparkSession, path, FACT, gold.PLAY_KEY)
    plays = _build_keyed_plays(
        silver.with_event_day(silver.get_latest_watch_percents(landed))
    )
    merge_result = table.merge(
        plays.drop("date").withColumnRenamed("captured_timestamp", "date"),
        ["watched_percent"],
    )
    outcome = when(col("is_new"), "inserted").otherwise("updated")
    outcomes = merge_result.rows.select(*gold.PLAY_KEY, outcome.alias("outcome"))
    return lookup_join(
        table.read().drop("day", "bucket"), outcomes, gold.PLAY_KEY
    ).fillna({"outcome": "kept"})


def follow_silver_in_fact(events: DataFrame, path: str) -> None:
    """Upsert plays from current silver `events` into the fact table of an incrementally updated lake."""
    KeyedTable(events.sparkSession, path, TIMED_FACT, EVENT_KEY).merge(
        _build_keyed_plays(events), ["watched_percent"]
    )


def start_media(media: DataFrame, path: str) -> None:
    """Initialize an incremental media dimension from existing rows."""
    metadata_columns = {"is_new": lit(False), "titled_at": lit(None).cast("string")}
    MergeTarget(media.sparkSession, path, MEDIA).create(
        with_timestamp(media, "created_at").withColumns(metadata_columns)
    )


def merge_into_media(landed: DataFrame, path: str) -> DataFrame:
    """Insert a batch's new videos and update the titles of existing ones; return the full dimension."""
    table = MergeTarget(landed.sparkSession, path, MEDIA)
    table.rewrite(gold.merge_media(table.read(), silver.conform(landed)))
    return table.read().drop("titled_at")


def start_visitors(visitors: DataFrame, path: str) -> None:
    """Initialize an incremental visitor dimension from existing rows."""
    metadata_columns = {"outcome": lit("kept"), "seen_at": lit(None).cast("timestamp")}
    _get_visitor_change_log(visitors.sparkSession, path).create(
        visitors.withColumns(metadata_columns)
    )


def merge_into_visitors(landed: DataFrame, path: str) -> DataFrame:
    """Upsert each visitor's latest location in the batch; return all visitors with their `outcome`."""
    visitors = gold.build_visitor_dimension(silver.conform(landed))
    return merge_sightings(
        visitors.withColumn("seen_at", lit(None).cast("timestamp")), path
    )


@working_tables()
def merge_sightings(sightings: DataFrame, path: str) -> DataFrame:
    """Upsert `get_latest_visitor_records` output as in `merge_into_visitors`, ignoring records older than the stored one."""
    change_log = _get_visitor_change_log(sightings.sparkSession, path)
    version = change_log.begin()
    sightings = materialize(sightings, "sightings")
    existing = change_log.combine(
        lookup_join(
            change_log.entries(),
            sightings.select("visitor_id"),
            "visitor_id",
            "left_semi",
        )
    )
    change_log.add(gold.detect_visitor_changes(existing, sightings), version)
    outcome = when(col(VERSION) == version, col("outcome")).otherwise("kept")
    return change_log.read().withColumn("outcome", outcome).drop("seen_at", VERSION)


def _get_visitor_change_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(
        spark,
        path,
        VISITORS,
        lambda entries: deduplicate_by_max(entries, ["visitor_id"], [VERSION]),
    )


def _build_keyed_plays(events: DataFrame) -> DataFrame:
    return gold.build_engagement_fact(events, keeping=["captured_timestamp", "day"])
