"""List and read millions of small files on the executors.

Spark's file sources collect every file's name, size and modification time on the driver each time they list a
directory. Here the listing is a regular DataFrame, and tasks access the files through Arrow file systems.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from watchlake.scratch import materialize_measured
from watchlake.session import task_count
from watchlake.sources.files import arrow_uri

FILE_LISTING_SCHEMA = "name string, length bigint, modified bigint"

# Target bytes per task, where each file counts as its length plus the cost of opening it.
TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 32 << 10
_ARROW_BATCH_BYTES = 4 << 20
# Matches the paths that Spark's built-in file sources ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|\Z))|\._COPYING_(?:/|\Z)")


def is_supported(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` is on a file system that Arrow supports."""
    return arrow_uri(spark, directory).startswith(("file:", "hdfs:", "s3:", "gs:"))


def list_files(
    spark: SparkSession, directory: str, subdirs: Collection[str] | None = None
) -> DataFrame:
    """Recursively list the non-hidden, non-empty files in `directory`, optionally restricted to `subdirs`.

    `name` is relative to `directory`, and `modified` is in epoch milliseconds. Subdirectories are listed in parallel.
    """
    uri = arrow_uri(spark, directory)
    schema = f"{FILE_LISTING_SCHEMA}, is_folder boolean"

    def list_entries(subdir):
        filesystem, root = fs.FileSystem.from_uri(uri)
        prefix = root.rstrip("/") + "/"
        selector = fs.FileSelector(
            prefix + subdir, allow_not_found=True, recursive=bool(subdir)
        )
        for info in filesystem.get_file_info(selector):
            name = info.path.removeprefix(prefix)
            if not _HIDDEN_PATH_PATTERN.search(name):
                modified = (info.mtime_ns or 0) // 10**6
                is_folder = info.type == fs.FileType.Directory
                yield {
                    "name": name,
                    "length": info.size or 0,
                    "modified": modified,
                    "is_folder": is_folder,
                }

    def expand_directories(batches):
        input_rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            entry
            for row in input_rows
            for entry in (list_entries(row["name"]) if row["is_folder"] else [row])
        )
        yield from (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(entries, 10_000)
        )

    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "true AS is_folder"
    )
    top_level = root_entry.mapInArrow(expand_directories, schema)
    if subdirs is not None:
        top_level = top_level.where(col("name").isin(*subdirs))
    listing = top_level.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        expand_directories, schema
    )
    return listing.where(~col("is_folder") & (col("length") > 0)).drop("is_folder")


def partition_file_listing(files: DataFrame) -> DataFrame | None:
    """Materialize a file listing and split it into task-sized range partitions. Return None if it is empty."""
    files, metrics = materialize_measured(
        files, "files", count=count("*"), cost=F.sum(col("length") + _OPEN_COST_BYTES)
    )
    if not metrics["count"]:
        return None
    num_partitions = min(
        metrics["count"], task_count(files.sparkSession, metrics["cost"], TASK_BYTES)
    )
    return files.repartitionByRange(num_partitions, "name")


def read_files(files: DataFrame, directory: str) -> DataFrame:
    """Return the `name` and binary `content` of each listed file in `directory`. The listing may be a stream."""
    uri = arrow_uri(files.sparkSession, directory)

    def read_partition(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for batch in batches:
            for name in batch["name"].to_pylist():
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    rows.append({"name": name, "content": file.read()})
                buffered_bytes += len(name) + len(rows[-1]["content"])
                if buffered_bytes >= _ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return files.select("name").mapInArrow(
        read_partition, "name string, content binary"
    )
