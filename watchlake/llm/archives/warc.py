"""WARC 1.1 (ISO 28500) support: serialize records and read a directory of files as a DataFrame."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from watchlake.llm.archives.files import (
    MAX_LINE_BYTES,
    list_archives,
    open_archive,
    read_exactly,
    iter_record_batches,
    split_http,
)

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Columns copied directly from WARC header fields.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty `fields` and adding the length and digest of `block`."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder` into a DataFrame with one row per record.

    Each row has the `path`, main header fields, `http_head`, `payload_bytes`, `payload` (unless
    `payloads` is False) and `intact`, which indicates whether the stored bytes match the declared
    digests. Tasks stream one record at a time. A malformed file fails the read.
    """
    string_fields = [
        (name, pa.string()) for name in ("path", *_HEADER_BY_COLUMN, "http_head")
    ]
    fields = [*string_fields, ("payload_bytes", pa.int64()), ("intact", pa.bool_())]
    schema = pa.schema([*fields, ("payload", pa.binary())] if payloads else fields)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return iter_record_batches(
            (row for path in paths for row in _rows(path)), schema
        )

    return list_archives(spark, folder, "warc").mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def _rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for fields, block in _iter_records(stream, path):
            row = {
                column: fields.get(name) for column, name in _HEADER_BY_COLUMN.items()
            }
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            payload_intact = row["record_type"] == "revisit" or _matches_digest(
                row["payload_digest"], payload
            )
            yield row | {
                "path": path,
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "intact": payload_intact
                and _matches_digest(fields.get("warc-block-digest"), block),
                "payload": payload,
            }


def _iter_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
        fields, name = {"": ""}, ""
        while (
            header_line := stream.readline(MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(f"{path}: a record declares no length")
        yield fields, read_exactly(stream, int(fields["content-length"]))


def _matches_digest(declared_digest: str | None, data: bytes) -> bool:
    """Check `data` against a hex or Base32 digest; return True if the digest is missing or its algorithm is unsupported."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
