"""Convert legacy ARC files to WARC files with deduplicated payloads."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from watchlake.llm.archives.arc import VERSION_BLOCK_SCHEME, ArcRecord, read_arc
from watchlake.llm.archives.files import (
    list_archives,
    open_archive,
    iter_record_batches,
    split_http,
    write_archive,
)
from watchlake.llm.archives.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    compute_digest,
    build_warc_record,
)
from watchlake.llm.joins import salted_left_join
from watchlake.scratch import materialize
from watchlake.sources.files import StoragePath

MIN_REVISIT_BYTES = 100

_INDEX_STRING_COLUMNS = (
    "path",
    "record_id",
    "url",
    "date",
    "http_head",
    "payload_digest",
)
_INDEX_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _INDEX_STRING_COLUMNS), ("ordinal", pa.int64())]
)
_COUNT_COLUMNS = ("warcinfo", "response", "resource", "revisit", "damaged")
_REPORT_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("target", pa.string()),
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
    ]
)
# Placeholders that ARC files use for missing values.
_MISSING_VALUES = ("", "-", "0.0.0.0", "no-type")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    first_by: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` under `source` to a `.warc.gz` under `target`; return its record counts by type.

    A version block becomes a `warcinfo` record, an HTTP capture a `response`, and any other capture a
    `resource`. IDs derive from file name, ordinal, URL and date, so reruns are byte-identical. Responses
    with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the lowest
    `first_by` is kept and the rest become `revisit` records that refer to it. `first_by` may use `date`,
    `url`, `http_head`, `path` and `ordinal`; nulls sort last, and the record ID breaks ties, such as
    between duplicate records.

    Files are streamed twice, one record at a time with one task per file; payloads are never shuffled.
    Payloads may be empty or very large. Corrupt sections are skipped and counted, zero-byte files are
    ignored, and a directory without archives produces an empty target.
    """
    source, target = (
        StoragePath(spark, folder).qualified() for folder in (source, target)
    )
    StoragePath(spark, target).make_folder()

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return iter_record_batches(
            (
                row
                for path in paths
                for row in _index_responses(path, source, min_revisit_bytes)
            ),
            _INDEX_SCHEMA,
        )

    def convert_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (plan for batch in batches for plan in batch.to_pylist())
        reports = (
            _convert_file(**plan, source=source, target=target, level=gzip_level)
            for plan in plans
        )
        return iter_record_batches(reports, _REPORT_SCHEMA)

    files = list_archives(spark, source, "arc")
    index = files.mapInArrow(index_files, from_arrow_schema(_INDEX_SCHEMA))
    sort_key = col(first_by) if isinstance(first_by, str) else first_by
    capture = struct(
        sort_key.isNull().alias("unranked"),
        sort_key.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    captures = materialize(
        index.select("path", "ordinal", "payload_digest", capture.alias("capture")),
        "captures",
    )
    digest_groups = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    )
    with_originals = salted_left_join(
        captures,
        digest_groups.where(col("copies") > 1),
        ["payload_digest"],
        "originals",
    )
    duplicates = with_originals.where(
        col("original.record_id") != col("capture.record_id")
    )
    revisit = struct("ordinal", "original.record_id", "original.url", "original.date")
    revisits = duplicates.groupBy("path").agg(collect_list(revisit).alias("revisits"))
    plans = files.join(revisits, "path", "left").repartition(max(1, files.count()))
    return materialize(
        plans.mapInArrow(convert_files, from_arrow_schema(_REPORT_SCHEMA)),
        "conversion-report",
    )


def _get_record_type(record: ArcRecord) -> str:
    if record.url.startswith(VERSION_BLOCK_SCHEME):
        return "warcinfo"
    return "response" if record.block.startswith(b"HTTP/") else "resource"


def _make_record_id(relative_path: str, ordinal: int, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{relative_path} {ordinal} {record.url} {record.date}').urn}>"


def _index_responses(path: str, source: str, min_bytes: int) -> Iterator[dict]:
    """Yield an index row for each response in a file whose payload is large enough to deduplicate."""
    with open_archive(path) as stream:
        for ordinal, record in enumerate(read_arc(stream)):
            if record and _get_record_type(record) == "response":
                http_head, payload = split_http(record.block)
                if len(payload) >= min_bytes:
                    record_id = _make_record_id(
                        path.removeprefix(source), ordinal, record
                    )
                    values = (
                        path,
                        record_id,
                        record.url,
                        record.date,
                        http_head.decode("latin-1"),
                        compute_digest(payload),
                    )
                    yield dict(zip(_INDEX_STRING_COLUMNS, values), ordinal=ordinal)


def _convert_file(
    path: str, revisits: list[dict] | None, source: str, target: str, level: int
) -> dict:
    relative_path = path.removeprefix(source)
    # An uncompressed file keeps its extension to avoid colliding with a gzipped file of the same name.
    output_path = (
        f"{target}{re.sub(r'(?<![.]arc)[.]arc[.]gz$', '', relative_path)}.warc.gz"
    )
    originals = {revisit["ordinal"]: revisit for revisit in revisits or []}
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)

    def iter_warc_records() -> Iterator[bytes]:
        warcinfo_id = None
        with open_archive(path) as stream:
            for ordinal, record in enumerate(read_arc(stream)):
                if record is None:
                    counts["damaged"] += 1
                    continue
                record_type = (
                    "revisit" if ordinal in originals else _get_record_type(record)
                )
                counts[record_type] += 1
                record_id = _make_record_id(relative_path, ordinal, record)
                fields = {
                    "WARC-Type": record_type,
                    "WARC-Record-ID": record_id,
                    "WARC-Date": record.date,
                }
                if record_type == "warcinfo":
                    warcinfo_id = record_id
                    yield _build_warcinfo_record(
                        fields, record, posixpath.basename(output_path)
                    )
                else:
                    yield _build_capture_record(
                        fields | {"WARC-Warcinfo-ID": warcinfo_id},
                        record,
                        originals.get(ordinal),
                    )

    write_archive(output_path, iter_warc_records(), level)
    return {"source": path, "target": output_path, **counts}


def _build_warcinfo_record(
    fields: Mapping[str, str], version_block: ArcRecord, file_name: str
) -> bytes:
    lines = [
        b"format: WARC File Format 1.1",
        b"converted-from: " + version_block.url.encode(),
    ]
    lines += [
        b"arc-version-block: " + line
        for line in version_block.block.splitlines()
        if line
    ]
    fields = {
        **fields,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_warc_record(fields, b"".join(line + b"\r\n" for line in lines))


def _build_capture_record(
    fields: Mapping[str, str | None],
    record: ArcRecord,
    original: Mapping[str, str] | None,
) -> bytes:
    http_head, payload = split_http(record.block)
    arc_fields = {
        "WARC-IP-Address": record.ip_address,
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
        **{f"ARC-{name}": value for name, value in record.middle_fields.items()},
    }
    populated_fields = {
        name: value
        for name, value in arc_fields.items()
        if value not in _MISSING_VALUES
    }
    fields = {
        **fields,
        "WARC-Target-URI": record.url,
        **populated_fields,
        "WARC-Payload-Digest": compute_digest(payload),
    }
    if original is None:
        return build_warc_record(fields, record.block)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(fields | revisit_fields, http_head)
