"""The landing zone: raw JSON events in one `load_date=YYYY-MM-DD` directory per load.

Each file is a single JSON document containing a page of events, regardless of its name. The exception
is files that this library writes to a load's reserved `LINES_FOLDER` subdirectory, which are JSON Lines.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    regexp_extract,
    replace,
    timestamp_millis,
    try_url_decode,
    when,
    xxhash64,
)

from watchlake.functions.times import extract_load_date
from watchlake.schemas import LANDING_EVENTS
from watchlake.scratch import working_tables
from watchlake.session import default_settings, listing_settings, session_with_defaults
from watchlake.sources import small_files
from watchlake.sources.files import StoragePath
from watchlake.sources.tables import Day, append_rows, empty_table, read_or_empty

DOCUMENTS = "file_path string, content string"

_LAYOUT, _LINES = "watchlake_layout", "lines"
LINES_FOLDER = f"{_LAYOUT}={_LINES}"
_LINES_FILE = f"^load_date=[^/]*/{LINES_FOLDER}/part-[^/]*$"

# Streams process a backlog in micro-batches of about this size, so an interruption loses little progress.
BATCH_BYTES = 256 * 2**30
# About 100 MB of JSON text.
EVENTS_PER_FILE = 250_000

# Whole files are read with the binaryFile source, which opens small files five times faster than the text source.
_BINARY_FILES = "path string not null, modificationTime timestamp not null, length bigint not null, content binary"


class Load(NamedTuple):
    """The files for one load `day` (None if undated). `mark` fingerprints their names, sizes and modification times.

    A load is `scattered` if any of its files is outside the day's top-level directory in the landing zone.
    """

    day: str | None
    mark: str
    scattered: bool


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading large numbers of small files.

    By default each task reads only 32 files, which produces many small files in the next layer. The driver
    also lists up to a month of directories by itself and fetches block locations for every file.
    """
    return {
        **listing_settings(spark),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
        "spark.sql.sources.ignoreDataLocality": "true",
    }


def list_loads(spark: SparkSession, zone: str) -> list[Load]:
    """Return all loads in the landing zone, oldest first. Files are listed in parallel without being opened."""
    root = StoragePath(spark, zone)
    if not root.exists():
        return []
    day = col("day")
    with default_settings(spark, small_file_settings(spark)):
        if small_files.is_supported(spark, zone):
            metadata_cols = {
                "name": _unescape_path(col("name")),
                "modificationTime": timestamp_millis("modified"),
            }
            files_df = small_files.list_files(spark, zone).withColumns(metadata_cols)
        else:
            files_df = spark.read.load(
                zone, "binaryFile", recursiveFileLookup=True
            ).withColumn("name", _relative_path(root))
        loads_df = (
            files_df.withColumn("day", extract_load_date("name").cast("string"))
            .groupBy("day")
            .agg(
                concat_ws(
                    "_",
                    day,
                    count("*"),
                    F.hex(bit_xor(xxhash64("name", "length", "modificationTime"))),
                ),
                bool_or(
                    day.isNull()
                    | ~col("name").startswith(format_string("load_date=%s/", day))
                ),
            )
        )
        return sorted(
            (Load(*row) for row in loads_df.collect()), key=lambda load: load.day or ""
        )


def append_events(events: DataFrame, zone: str) -> None:
    """Append events, with all their columns, to the landing zone, partitioned by `load_date`.

    File names are unique, so later writes to the same day overwrite nothing. Nulls are written explicitly
    to distinguish null fields from missing ones. Files are gzipped because every line repeats the field
    names. Gzip is not splittable, so each file is capped at `EVENTS_PER_FILE` records.
    """
    writer = _line_writer(events).option("maxRecordsPerFile", EVENTS_PER_FILE)
    writer.option("zlib.compress.level", "BEST_SPEED").json(
        zone, compression="gzip", ignoreNullFields=False
    )


def append_event_texts(events: DataFrame, zone: str, load_date: date) -> None:
    """Append the JSON strings in the `event` column to the landing zone partition for `load_date`."""
    _line_writer(events.select("event", lit(load_date).alias("load_date"))).text(zone)


def read_events(
    spark: SparkSession, zone: str, schema: str = LANDING_EVENTS
) -> DataFrame:
    """Read the `schema` fields of all JSON Lines events. A missing landing zone returns an empty DataFrame."""
    jsonl_dirs = StoragePath(spark, zone).matching(f"load_date=*/{LINES_FOLDER}")
    empty_df = empty_table(spark, schema)
    if not jsonl_dirs:
        return empty_df
    return (
        spark.read.schema(schema)
        .option("basePath", zone)
        .json(jsonl_dirs)
        .select(*empty_df.columns)
    )


def read_documents(
    spark: SparkSession,
    zone: str,
    load_dates: Iterable[Day] | None = None,
    anywhere: bool = False,
) -> DataFrame:
    """Read raw documents as (`file_path` relative to `zone`, `content`), optionally filtered to `load_dates`.

    Only the directories for those dates are searched, or the whole zone if `anywhere` is set. Missing
    directories are treated as empty; any other read error is raised. Each line of a JSON Lines file is
    a separate document, so large uncompressed files are split across tasks.
    """
    root = StoragePath(spark, zone)
    days = None if load_dates is None else {str(day or "") for day in load_dates}
    partition_names = (
        None if days is None or anywhere else [f"load_date={day}" for day in days]
    )
    if partition_names is None:
        source_dirs, jsonl_dirs = [root], root.matching(f"load_date=*/{LINES_FOLDER}")
    else:
        source_dirs = [root / name for name in partition_names]
        jsonl_dirs = [
            path
            for directory in source_dirs
            for path in directory.matching(LINES_FOLDER)
        ]
    paths = [str(directory) for directory in source_dirs if directory.exists()]
    if not paths:
        return empty_table(spark, DOCUMENTS)

    def filter_by_load_date(df: DataFrame, file_path: Column) -> DataFrame:
        day = coalesce(extract_load_date(file_path).cast("string"), lit(""))
        return df.where(day.isin(*days)) if anywhere and days is not None else df

    def scan_files(source_paths: list[str], file_format: str) -> DataFrame:
        return filter_by_load_date(
            spark.read.load(source_paths, file_format, recursiveFileLookup=True),
            _relative_path(root),
        )

    if small_files.is_supported(spark, zone):
        files_df = small_files.partition_file_listing(
            filter_by_load_date(
                _list_page_files(spark, zone, partition_names),
                _unescape_path(col("name")),
            )
        )
        pages_df = (
            empty_table(spark, DOCUMENTS)
            if files_df is None
            else _read_page_files(files_df, zone)
        )
    else:
        pages_df = _pages_from_scan(scan_files(paths, "binaryFile"), root)
    return _combine_documents(
        pages_df, scan_files(jsonl_dirs, "text") if jsonl_dirs else None, root
    )


def note_arrivals(spark: SparkSession, zone: str, arrivals: str) -> None:
    """Record the landing zone's new page files in the `arrivals` table. Safe to retry after a partial failure."""
    with working_tables():
        known_files_df = (
            read_or_empty(spark, arrivals, small_files.FILE_LISTING_SCHEMA)
            .select("name")
            .hint("merge")
        )
        new_files_df = small_files.partition_file_listing(
            _list_page_files(spark, zone).join(known_files_df, "name", "left_anti")
        )
        if new_files_df is not None:
            append_rows(new_files_df, arrivals)


def stream_documents(
    spark: SparkSession,
    zone: str,
    batch_bytes: int = BATCH_BYTES,
    arrivals: str | None = None,
) -> DataFrame:
    """Stream documents like `read_documents`, processing each new file once. Can start before the first load.

    If an `arrivals` table is given, the stream reads the page files that `note_arrivals` records there. This
    avoids listing and tracking them individually, which does not scale to millions of files.
    """
    root = StoragePath(spark, zone)
    if not root.exists():
        root.make_folder()
    session = session_with_defaults(spark, small_file_settings(spark))
    # The default maxFileAge would skip files that arrive with a modification time over a week old.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    max_bytes_options = {**options, "maxBytesPerTrigger": str(batch_bytes)}
    if arrivals is None:
        pages_df = _pages_from_scan(
            session.readStream.options(**max_bytes_options).load(
                zone, "binaryFile", _BINARY_FILES
            ),
            root,
        )
    else:
        StoragePath(spark, arrivals).make_folder()
        # Each arrivals file, however small, lists enough page files to fill a task.
        session.conf.set("spark.sql.files.openCostInBytes", small_files.TASK_BYTES)
        max_files_options = {
            **options,
            "maxFilesPerTrigger": str(max(1, batch_bytes // small_files.TASK_BYTES)),
        }
        pages_df = _read_page_files(
            session.readStream.options(**max_files_options)
            .schema(small_files.FILE_LISTING_SCHEMA)
            .parquet(arrivals),
            zone,
        )
    lines_df = session.readStream.options(**max_bytes_options).text(
        f"{zone}/load_date=*/{LINES_FOLDER}", pathGlobFilter="part-*"
    )
    return _combine_documents(pages_df, lines_df, root)


def _line_writer(events: DataFrame) -> DataFrameWriter:
    return (
        events.withColumn(_LAYOUT, lit(_LINES))
        .write.mode("append")
        .partitionBy("load_date", _LAYOUT)
    )


def _list_page_files(
    spark: SparkSession, zone: str, only: Collection[str] | None = None
) -> DataFrame:
    return small_files.list_files(spark, zone, only).where(
        ~col("name").rlike(_LINES_FILE)
    )


def _read_page_files(files_df: DataFrame, zone: str) -> DataFrame:
    return small_files.read_files(files_df, zone).select(
        _unescape_path(col("name")), col("content").cast("string")
    )


def _pages_from_scan(files_df: DataFrame, root: StoragePath) -> DataFrame:
    pages_df = files_df.where(~_relative_uri(root).rlike(_LINES_FILE))
    return pages_df.select(_relative_path(root), col("content").cast("string"))


def _combine_documents(
    pages_df: DataFrame, lines_df: DataFrame | None, root: StoragePath
) -> DataFrame:
    if lines_df is not None:
        json_array = concat(lit("["), "value", lit("]"))
        pages_df = pages_df.union(
            lines_df.where(_relative_uri(root).rlike(_LINES_FILE)).select(
                _relative_path(root), json_array
            )
        )
    return pages_df.toDF("file_path", "content")


def _relative_uri(root: StoragePath) -> Column:
    return regexp_extract(
        "_metadata.file_path",
        rf"^[^:]++:(?://[^/]*+)?(?:/[^/]++){{{root.depth()}}}/(.*)",
        1,
    )


def _relative_path(root: StoragePath) -> Column:
    """Return the scanned file's path relative to `root`, decoding both URI and archive-restore escapes."""
    escaped_path = _relative_uri(root)
    return when(
        col("_metadata.file_path").contains("%"),
        _unescape_path(_unescape_path(escaped_path)),
    ).otherwise(escaped_path)


def _unescape_path(path: Column) -> Column:
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
