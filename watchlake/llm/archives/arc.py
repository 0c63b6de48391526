"""Parser for the legacy ARC format: a version block, then records with a header line and a declared number of bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from watchlake.llm.archives.files import CORRUPTION_ERRORS, MAX_LINE_BYTES, read_exactly

VERSION_BLOCK_SCHEME = "filedesc:"

# Header fields between the content type and the length, by ARC version.
EXTRA_FIELDS_BY_VERSION = {
    b"1": (),
    b"2": ("Result-code", "Checksum", "Location", "Offset", "Filename"),
}

# Old crawlers left spaces in URLs and content types, so header lines are split at the IP address and date.
_IP_AND_DATE_PATTERN = re.compile(r" ([0-9A-Fa-f.:]{1,45}|-) ([0-9]{8,17}) ")
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[^!-~]")
_NON_PRINTABLE_PATTERN = re.compile(r"[^ -~]")


class ArcRecord(NamedTuple):
    """An ARC record with an ISO 8601 date and a URL whose spaces and other unsafe bytes are percent-encoded."""

    url: str
    ip_address: str
    date: str
    content_type: str
    middle_fields: dict[str, str]
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | None]:
    """Yield the records of an ARC stream, including version blocks, and None for each corrupt section.

    Each version block sets the layout of subsequent headers, so concatenated files of both versions are
    supported. After an invalid header, parsing resumes at the next valid one; truncation ends the stream.
    """
    extra_fields, in_corrupt_section = None, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if line.isspace():
                continue
            header = _parse_header(line.decode("latin-1").rstrip("\r\n"), extra_fields)
            if header is None:
                if not in_corrupt_section:
                    yield None
                in_corrupt_section = True
                continue
            url, ip_address, date, fields, length = header
            block, in_corrupt_section = read_exactly(stream, length), False
            if url.startswith(VERSION_BLOCK_SCHEME):
                extra_fields = EXTRA_FIELDS_BY_VERSION.get(
                    block.lstrip().partition(b" ")[0]
                )
            split_at = len(fields) - len(extra_fields or ())
            yield ArcRecord(
                url,
                ip_address,
                date,
                " ".join(fields[:split_at]),
                dict(zip(extra_fields or (), fields[split_at:])),
                block,
            )
    except CORRUPTION_ERRORS:
        yield None


def _parse_header(
    line: str, extra_fields: tuple[str, ...] | None
) -> tuple[str, str, str, list[str], int] | None:
    if line.startswith(VERSION_BLOCK_SCHEME):
        extra_fields = ()
    if extra_fields is None or not (ip_date_match := _IP_AND_DATE_PATTERN.search(line)):
        return None
    *fields, length = _NON_PRINTABLE_PATTERN.sub(
        "?", line[ip_date_match.end() :]
    ).split(" ")
    if len(fields) < len(extra_fields) or not length.isdigit() or len(length) > 18:
        return None
    digits = ip_date_match[2].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat()
    except ValueError:
        return None
    url = _UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", line[: ip_date_match.start()]
    )
    return url, ip_date_match[1], f"{date}Z", fields, int(length)
