"""Restore a landing zone from an archive table with one row per raw file."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from watchlake.sources.files import arrow_uri
from watchlake.sources.landing import LINES_FOLDER

# Percent-encode reserved names and names that Hadoop would reject, hide or resolve outside the landing zone.
_NAME_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    (r"(?<![^/])_", "%5F"),
    (r"(?<![^/])\.", "%2E"),
    (LINES_FOLDER, LINES_FOLDER.replace("=", "%3D")),
)


def restore_files(archive_df: DataFrame, zone: str) -> None:
    """Write each (`file_path`, `content`) row as a file under `zone`, on a file system that Arrow supports.

    Executors write each file to a temporary path and rename it when complete, so readers never see a
    partial file. Task retries are idempotent: they write the same bytes to the same paths.
    """
    uri = arrow_uri(archive_df.sparkSession, zone)

    def write_files(batches):
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for directory in {posixpath.dirname(path) for path in paths}:
                file_system.create_dir(directory)
            for path, content in zip(paths, batch["content"]):
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, path)
            yield batch.select(["name"])

    escaped_path = col("file_path")
    for pattern, replacement in _NAME_ESCAPES:
        escaped_path = regexp_replace(escaped_path, pattern, replacement)
    written_df = archive_df.select(escaped_path.alias("name"), "content").mapInArrow(
        write_files, "name string"
    )
    written_df.write.format("noop").mode("append").save()
