"""Read and write tables by path."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from watchlake.schemas import DATASET_TABLES
from watchlake.session import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    default_settings,
    listing_settings,
)
from watchlake.sources.files import StoragePath

# A date partition value, as a date or ISO string; None is the partition for rows without a date.
Day = date | str | None

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Per-file overhead dominates when writing small partitions, so spread even a few megabytes across tasks.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    # Avoid null literal columns: they would be constant-folded into join conditions, leaving no join key.
    return (
        spark.range(0)
        .select(inline(lit(None).cast(ArrayType(_to_struct_type(schema)))))
        .limit(0)
    )


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory using its declared schema."""
    return spark.read.schema(DATASET_TABLES[name]).parquet(dataset_path(data_dir, name))


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table using its stored schema."""
    with _use_listing_settings(spark):
        return spark.read.load(path, table_format)


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    table_format: str = "parquet",
) -> DataFrame:
    """Read the columns in `schema`, or return an empty DataFrame if the table does not exist."""
    if not StoragePath(spark, path).exists():
        return empty_table(spark, schema)
    return _read_with_schema(spark, path, _to_struct_type(schema), table_format)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, days: Iterable[Day]
) -> DataFrame:
    """Read the given days from a Parquet table partitioned by `column`, without listing other partitions' files."""
    partition_dirs = {partition_folder(column, day) for day in days} & set(
        StoragePath(spark, path).names()
    )
    if not partition_dirs:
        return empty_table(spark, schema)
    with _use_listing_settings(spark):
        df = (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(f"{path}/{name}" for name in partition_dirs))
        )
    return df.select(*schema.names)


def partition_folder(column: str, day: Day) -> str:
    """Return the Hive-style partition directory name for `day`."""
    return f"{column}={_NULL_PARTITION if day is None else day}"


def is_empty_table_dir(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists but has no files to infer a schema from, e.g. an empty partitioned table."""
    table_dir = StoragePath(spark, path)
    return table_dir.exists() and not table_dir.holds("[!_.]*")


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has at least one partition directory."""
    return StoragePath(spark, path).holds("*=*")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite a table's data and schema, then read it back and return it."""
    writer = rows.write.options(overwriteSchema="true", partitionOverwriteMode="static")
    with use_write_settings(rows.sparkSession, bool(partition_by)):
        writer.save(
            path, format=table_format, mode="overwrite", partitionBy=partition_by
        )
    return _read_with_schema(rows.sparkSession, path, rows.schema, table_format)


def append_rows(
    rows: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> None:
    """Append rows to a Parquet table, creating it if needed."""
    with use_write_settings(rows.sparkSession, bool(partition_by)):
        rows.write.parquet(path, mode="append", partitionBy=partition_by)


def use_write_settings(
    spark: SparkSession, partitioned: bool
) -> AbstractContextManager[None]:
    """Return a context manager that configures any session for writing tables and reading them back."""
    settings = {
        **TIMESTAMP_PUSHDOWN_SETTINGS,
        **listing_settings(spark),
        **(_PARTITIONED_WRITE_SETTINGS if partitioned else {}),
    }
    return default_settings(spark, settings)


def cluster_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows for a partitioned write to limit files per partition and split large partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str | list[str]
) -> None:
    """Overwrite only the Parquet partitions present in `rows` (dynamic partition overwrite)."""
    with use_write_settings(rows.sparkSession, partitioned=True):
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own `batch_id` partition, overwriting it so that replays are idempotent."""
    rows.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def _read_with_schema(
    spark: SparkSession, path: str, schema: StructType, table_format: str
) -> DataFrame:
    # Plain file formats store no schema for an empty partitioned table; transactional formats reject an explicit one.
    read_schema = schema if table_format in ("parquet", "orc") else None
    with _use_listing_settings(spark):
        return spark.read.load(path, table_format, read_schema).select(*schema.names)


def _use_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    return default_settings(spark, listing_settings(spark))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
