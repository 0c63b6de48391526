"""Shared helpers for reading query inputs and creating output lakes."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from watchlake.jobs import medallion, publish
from watchlake.lake import Lake
from watchlake.operators import bronze
from watchlake.operators.frames import split_by_range
from watchlake.operators.star import StarSchema
from watchlake.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT
from watchlake.scratch import new_scratch_dir
from watchlake.sources import landing
from watchlake.sources.archive import restore_files
from watchlake.sources.tables import read_dataset_table

# Report input: a dataset directory or a lake maintained by the jobs.
Source = str | Lake

# Maps dataset snapshot names to their gold tables.
GOLD_SNAPSHOTS = {
    "stored_plays": FACT_ENGAGEMENT,
    "stored_media": DIM_MEDIA,
    "stored_visitors": DIM_VISITOR,
}

# Default run times for reproducible results: just after the recorded poll, and after the last raw files.
POLL_RUN_TIME = datetime(2024, 5, 1, 3, tzinfo=timezone.utc)
FILES_RUN_TIME = datetime(2024, 5, 11, tzinfo=timezone.utc)

BATCHES = 3


def table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from a dataset directory or from the corresponding lake layer.

    Tables with no corresponding layer, such as `saved_selections`, are read from the lake root.
    """
    if not isinstance(source, Lake):
        return read_dataset_table(spark, source, name)
    if name in GOLD_SNAPSHOTS:
        return publish.read_gold_table(spark, source, GOLD_SNAPSHOTS[name])
    if name == "landing_events":
        return bronze.bronze_to_landed(medallion.read_bronze(spark, source))
    if name == "landing_files":
        return landing.read_documents(spark, source.landing)
    return read_dataset_table(spark, source.root, name)


def stored_plays(spark: SparkSession, source: Source) -> DataFrame:
    """Read the engagement fact table."""
    return table(spark, source, "stored_plays")


def landing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read all landed events, including duplicates."""
    return table(spark, source, "landing_events")


def read_stored_star(spark: SparkSession, source: Source) -> StarSchema:
    """Read the fact table and both dimension tables as a star schema."""
    return StarSchema(*(table(spark, source, name) for name in GOLD_SNAPSHOTS))


def read_plays_with_location(spark: SparkSession, source: Source) -> DataFrame:
    """Read stored plays enriched with the visitor's IP address and country."""
    return StarSchema(
        stored_plays(spark, source), visitors=table(spark, source, "stored_visitors")
    ).plays(visitors=True)


def read_landed_batches(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> list[DataFrame]:
    """Read all landed events, split into batches by consecutive load date ranges."""
    return split_by_range(landing_events(spark, data_dir), "load_date", num_batches)


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(new_scratch_dir(spark, "lake"))


def resolve_output_lake(spark: SparkSession, source: Source) -> Lake:
    """Return the output lake for a report: `source` if it is a lake, otherwise a new one."""
    return source if isinstance(source, Lake) else create_lake(spark)


def create_lake_with_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and restore the dataset's archived raw files to its landing zone."""
    lake = create_lake(spark)
    restore_files(read_dataset_table(spark, data_dir, "landing_files"), lake.landing)
    return lake


def generate_database_name() -> str:
    """Generate a unique database name to avoid collisions between queries."""
    return f"watchlake_{uuid.uuid4().hex}"
