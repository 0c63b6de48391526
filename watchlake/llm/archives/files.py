"""Archive file I/O: Spark lists the files and tasks stream them on any file system that Arrow supports."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Exceptions raised when reading a corrupt or truncated gzip stream.
CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
MAX_LINE_BYTES = 1 << 24

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_HTTP_HEADERS_PATTERN = re.compile(rb"HTTP/.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the `path` of each uncompressed or gzipped archive under `folder`, split into partitions by file size."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return spark.read.load(folder, "binaryFile", **options).select("path")


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    filesystem, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(file_path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def write_archive(path: str, records: Iterable[bytes], level: int) -> None:
    """Write each record as a separate gzip member, so that readers can seek to any record.

    Output goes to a temporary file that is renamed once complete; a retried task overwrites the result.
    """
    filesystem, file_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(file_path))
    temp_path = f"{posixpath.dirname(file_path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, level, mtime=0))
    filesystem.move(temp_path, file_path)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks to avoid preallocating memory for a corrupt length."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _BUFFER_BYTES)))
        if not chunks[-1]:
            raise EOFError("a record is shorter than it declares")
        length -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload; a non-HTTP block is treated entirely as payload."""
    header_end = match.end() if (match := _HTTP_HEADERS_PATTERN.match(block)) else 0
    return block[:header_end], block[header_end:]


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Project `rows` onto `schema` and yield them as Arrow record batches of bounded size."""
    buffer, buffer_size, names = [], 0, schema.names
    for row in rows:
        buffer.append([row.get(name) for name in names])
        buffer_size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in buffer[-1]
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
