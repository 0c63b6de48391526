"""Data quality audits for missing, late-arriving, conflicting and malformed data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.operators import bronze, integrity, quality
from watchlake.plans.dataset import (
    Source,
    landing_events,
    stored_plays,
    read_stored_star,
    table,
)


def ingest_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per video that the API returned but that are missing from the landing zone."""
    return quality.reconcile_ingest(
        table(spark, source, "api_pages"), landing_events(spark, source)
    )


def landing_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report schema drift per load to catch renamed and dropped fields before defaults mask them."""
    documents = table(spark, source, "landing_files")
    return quality.detect_schema_drift(
        bronze.explode_document_events(bronze.judge_documents(documents))
    )


def load_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report volume, duplicates and invalid values per load date, including dates with no data."""
    return quality.compute_load_quality(landing_events(spark, source))


def load_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag missing loads, and loads with low volume or high error rates relative to the previous week."""
    return quality.load_alerts(
        quality.compute_load_quality(landing_events(spark, source))
    )


def redelivery_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find events with conflicting duplicates, where the version kept affects reported metrics."""
    return quality.redelivery_conflicts(landing_events(spark, source))


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report how late-arriving events changed each day's play count."""
    return quality.summarize_late_arrivals(landing_events(spark, source))


def lookback_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure late-event coverage for each candidate lookback window to help tune ingestion."""
    return quality.lookback_coverage(landing_events(spark, source))


def double_counted_plays(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate plays missed by deduplication on exact string matches."""
    return integrity.double_counted_plays(stored_plays(spark, source))


def silver_version_diff(
    spark: SparkSession, source: Source, last_load: date = date(2024, 4, 15)
) -> DataFrame:
    """Return events added or updated relative to the silver snapshot as of `last_load`."""
    return quality.get_changes_since(landing_events(spark, source), last_load)


def gold_integrity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of the gold tables' declared but unenforced key and range constraints."""
    return integrity.check_gold_integrity(read_stored_star(spark, source))
