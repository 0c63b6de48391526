"""Blue-green releases that replace the star schema without interrupting readers.

Rebuilds alternate between two directories. Readers switch to the new tables only when all three
are complete, and the old ones are retained until the next rebuild so that in-flight reads can finish.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from watchlake.functions.times import to_utc_date
from watchlake.lake import Lake
from watchlake.operators.star import StarSchema
from watchlake.schemas import DIM_MEDIA, DIM_VISITOR, FACT_ENGAGEMENT, GOLD_SCHEMAS
from watchlake.session import run_concurrently
from watchlake.sources import catalog
from watchlake.sources.change_log import VERSION
from watchlake.sources.files import StoragePath
from watchlake.sources.tables import cluster_for_write, write_table, use_write_settings

GOLD_TABLES = (FACT_ENGAGEMENT, DIM_MEDIA, DIM_VISITOR)

_FOLDERS = ("blue", "green")


@dataclass(frozen=True)
class Release:
    """A fully written version of the three star schema tables."""

    star: StarSchema
    lake: Lake
    number: int
    database: str | None

    def publish(self) -> StarSchema:
        """Make this the current release for path-based readers, and repoint the views in `database` if set."""
        spark = self.star.fact.sparkSession
        (_published(spark, self.lake) / str(self.number)).touch()
        if self.database:
            register_gold(spark, self.lake, self.database)
        return self.star


def write_release(star: StarSchema, lake: Lake, database: str | None = None) -> Release:
    """Write a star schema to the inactive directory. The fact table is partitioned by day for partition pruning."""
    spark = star.fact.sparkSession
    release_number = len(_published(spark, lake).names())
    folder = _FOLDERS[release_number % len(_FOLDERS)]
    in_use = (
        catalog.get_view_location(spark, database, name).endswith(f"/{folder}/{name}")
        for name in GOLD_TABLES
    )
    if release_number and database and any(in_use):
        # After a failure between publishing and registering, views still point to the directory about to be overwritten.
        register_gold(spark, lake, database)

    def write(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        return write_table(
            df,
            _get_release_path(lake, release_number, name),
            partition_by,
            lake.table_format,
        )

    fact = cluster_for_write(
        star.fact.withColumn("day", to_utc_date(col("date"))), "day"
    ).sortWithinPartitions("day", "date")
    tables = [
        (FACT_ENGAGEMENT, fact, "day"),
        (DIM_MEDIA, star.media),
        (DIM_VISITOR, star.visitors),
    ]
    with use_write_settings(spark, partitioned=True):
        written_tables = run_concurrently(
            spark, *(partial(write, *table) for table in tables)
        )
    return Release(StarSchema(*written_tables), lake, release_number, database)


def has_gold(spark: SparkSession, lake: Lake) -> bool:
    """Return whether the lake has a star schema available to readers."""
    return StoragePath(spark, resolve_table_path(spark, lake, FACT_ENGAGEMENT)).exists()


def resolve_table_path(spark: SparkSession, lake: Lake, name: str) -> str:
    """Return a gold table's path in the latest release, falling back to the path used by incremental updates."""
    release_count = len(_published(spark, lake).names())
    return (
        _get_release_path(lake, release_count - 1, name)
        if release_count
        else lake.gold_table(name)
    )


def build_view_query(name: str, stored_columns: list[str]) -> str:
    """Build view SQL over `{stored}` that omits metadata columns and, for a change log, selects the latest row per key."""
    declared_columns = [*StructType.fromDDL(GOLD_SCHEMAS[name]).names, "day"]
    columns = ", ".join(
        column for column in declared_columns if column in stored_columns
    )
    if VERSION not in stored_columns:
        return f"SELECT {columns} FROM {{stored}}"
    latest_query = f"SELECT max_by(struct({columns}), {VERSION}) AS latest FROM {{stored}} GROUP BY {declared_columns[0]}"
    return f"SELECT latest.* FROM ({latest_query})"


def register_gold(
    spark: SparkSession,
    lake: Lake,
    database: str,
    paths: Mapping[str, str] | None = None,
) -> None:
    """Register the gold tables in `database`, dimensions first. `paths` overrides their default locations."""
    catalog.create_database(spark, database, f"{lake.root}/warehouse")

    def prepare_view(name: str) -> tuple[str, str]:
        path = (paths or {}).get(name) or resolve_table_path(spark, lake, name)
        backing_table = catalog.get_inactive_table(spark, database, name)
        columns = catalog.register_table(
            spark, database, backing_table, path, lake.table_format, GOLD_SCHEMAS[name]
        )
        return name, build_view_query(name, columns).format(
            stored=catalog.table_name(database, backing_table)
        )

    for name, query in run_concurrently(
        spark, *(partial(prepare_view, name) for name in reversed(GOLD_TABLES))
    ):
        catalog.create_or_alter_view(spark, database, name, query)


def _published(spark: SparkSession, lake: Lake) -> StoragePath:
    return StoragePath(spark, f"{lake.gold}/_published")


def _get_release_path(lake: Lake, release_number: int, name: str) -> str:
    return lake.gold_table(f"{_FOLDERS[release_number % len(_FOLDERS)]}/{name}")
