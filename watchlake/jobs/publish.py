"""Publish gold data to consumers as catalog views, dashboard panels, CSV exports and model results."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchlake.functions.values import nan_to_null
from watchlake.jobs.medallion import write_gold_table
from watchlake.jobs.releases import (
    GOLD_TABLES,
    build_view_query,
    resolve_table_path,
    write_release,
)
from watchlake.lake import Lake
from watchlake.operators import panels
from watchlake.operators.frames import with_timestamp
from watchlake.operators.star import Selection, StarSchema
from watchlake.schemas import GOLD_SCHEMAS
from watchlake.sources import catalog, csv_files
from watchlake.sources.tables import empty_table, is_empty_table_dir, read_table

logger = logging.getLogger(__name__)


def publish_gold(star: StarSchema, lake: Lake, database: str) -> None:
    """Parse a star schema's timestamp strings to match the declared types, then write and register its tables."""
    typed_star = StarSchema(
        with_timestamp(star.fact),
        with_timestamp(star.media, "created_at"),
        star.visitors,
    )
    write_release(typed_star, lake, database).publish()


def registered_star(spark: SparkSession, database: str) -> StarSchema:
    """Read the gold tables from the catalog."""
    return StarSchema(
        *(spark.table(catalog.table_name(database, name)) for name in GOLD_TABLES)
    )


def read_gold_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Read a gold table by path, whether it was fully rebuilt or incrementally merged."""
    path = resolve_table_path(spark, lake, name)
    if is_empty_table_dir(spark, path):
        return empty_table(spark, GOLD_SCHEMAS[name])
    stored_df = read_table(spark, path, lake.table_format)
    return spark.sql(build_view_query(name, stored_df.columns), stored=stored_df)


def read_star(spark: SparkSession, lake: Lake) -> StarSchema:
    """Read the gold tables by path, for sessions without a persistent catalog."""
    return StarSchema(*(read_gold_table(spark, lake, name) for name in GOLD_TABLES))


def describe_gold(spark: SparkSession, database: str) -> DataFrame:
    """Verify catalog registration through SQL, returning each declared column's type, row count and non-null count."""
    statements = []
    for name in GOLD_TABLES:
        table = catalog.table_name(database, name)
        columns = spark.table(table).drop("day").dtypes
        stack_args = ", ".join(
            f"{catalog.literal(column)}, {catalog.literal(data_type)}, count(*), count({catalog.quote_identifier(column)})"
            for column, data_type in columns
        )
        statements.append(
            f"SELECT '{name}', stack({len(columns)}, {stack_args}) FROM {table}"
        )
    column_stats = spark.sql(" UNION ALL ".join(statements))
    return column_stats.toDF(
        "table_name", "column_name", "data_type", "row_count", "filled"
    )


def dashboard_panels(
    spark: SparkSession, database: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute all dashboard panels from the registered gold tables; omit `selection` for the default view."""
    return panels.compute_star_panels(registered_star(spark, database).where(selection))


def export_records(star: StarSchema, folder: str) -> DataFrame:
    """Export the star schema's selected records as CSV to a new directory, and return the export as read back."""
    records = star.records().withColumn(
        "watched_percent", nan_to_null(col("watched_percent"))
    )
    csv_files.write_csv(records, folder)
    return csv_files.read_csv(records.sparkSession, folder, records.schema)


def publish_model(
    results: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    lake: Lake,
    name: str,
) -> DataFrame:
    """Write model results to gold table `name`; write their evaluation summary to `<name>_report` and log it."""
    stored_df = write_gold_table(results, lake, name)
    for row in write_gold_table(evaluate(stored_df), lake, f"{name}_report").collect():
        logger.info("%s: %s", name, row.asDict())
    return stored_df
