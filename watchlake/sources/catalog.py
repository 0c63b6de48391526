"""Register tables and views in the Spark catalog.

Paths are fully qualified first, because the catalog resolves relative paths against its warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from watchlake.session import default_settings
from watchlake.sources.files import StoragePath
from watchlake.sources.tables import is_empty_table_dir, is_partitioned


def quote_identifier(name: str) -> str:
    """Quote a name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name for use in SQL."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at `location` if it does not exist."""
    location = StoragePath(spark, location).qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {literal(location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    table_format: str = "parquet",
    fallback_schema: str | None = None,
) -> list[str]:
    """Register `path` as external table `database.table`, replacing any existing entry, and return its columns.

    The schema is inferred from the data, or taken from `fallback_schema` if the directory has no data.
    Dropping an existing external table leaves its data intact. A managed table of the same name raises
    ValueError, because dropping it would delete its files.
    """
    name = table_name(database, table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    schema = (
        StructType.fromDDL(fallback_schema)
        if fallback_schema and is_empty_table_dir(spark, path)
        else None
    )
    table_df = spark.catalog.createTable(
        name, StoragePath(spark, path).qualified(), table_format, schema
    )
    if table_format in ("parquet", "orc") and is_partitioned(spark, path):
        # Gathering per-partition file statistics would trigger an extra job.
        with default_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.catalog.recoverPartitions(name)
    return table_df.columns


def get_inactive_table(spark: SparkSession, database: str, view: str) -> str:
    """Return whichever of the view's two alternating backing tables is not currently in use."""
    return (
        f"{view}_b"
        if _get_active_table(spark, database, view) == f"{view}_a"
        else f"{view}_a"
    )


def get_view_location(spark: SparkSession, database: str, view: str) -> str:
    """Return the location of the view's active backing table, or an empty string if the view does not exist."""
    if table := _get_active_table(spark, database, view):
        details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}")
        return details_df.where("col_name = 'Location'").first()["data_type"]
    return ""


def create_or_alter_view(
    spark: SparkSession, database: str, view: str, query: str
) -> None:
    """Define `database.view` as `query`. An existing view is altered atomically, so it stays queryable."""
    name = table_name(database, view)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _get_active_table(spark: SparkSession, database: str, view: str) -> str | None:
    name = table_name(database, view)
    ddl = (
        spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
        if spark.catalog.tableExists(name)
        else ""
    )
    return next(
        (
            table
            for table in (f"{view}_a", f"{view}_b")
            if quote_identifier(table) in ddl
        ),
        None,
    )
