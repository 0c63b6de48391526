"""Tests for ARC-to-WARC conversion and WARC reading. All captures are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from tests.comparison import assert_rows
from watchlake.llm import joins
from watchlake.llm.archives.arc import read_arc
from watchlake.llm.archives.conversion import convert_arc_to_warc
from watchlake.llm.archives.warc import read_warc, build_warc_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# A payload that resembles both ARC and WARC records.
ADVERSARIAL_PAYLOAD = (
    b"\n\nhttp://b.example/ 192.0.2.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 2
)


def make_arc_record(
    url, block, date="19961104142103", version=1, content_type="text/html"
):
    v2_fields = " 200 fac0 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode(
            "latin-1"
        )
        + block
        + b"\n"
    )


def make_version_block(version=1):
    return make_arc_record(
        "filedesc://old.arc",
        b"%d 0 Crawler\nURL IP-address\n" % version,
        version=version,
    )


def run_conversion(spark, tmp_path, files, **options):
    (tmp_path / "old files").mkdir(exist_ok=True)
    for name, records in files.items():
        path = tmp_path / "old files" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
    report_df = convert_arc_to_warc(
        spark, str(tmp_path / "old files"), str(tmp_path / "new"), **options
    )
    return report_df, read_warc(spark, str(tmp_path / "new"))


def test_parses_v1_and_v2_arc_headers():
    record_with_spaces = make_arc_record(
        "http://a.example/x y\xe9",
        ADVERSARIAL_PAYLOAD,
        "199611041421",
        content_type="text/html; charset=x",
    )
    arc_bytes = (
        make_version_block()
        + record_with_spaces
        + make_version_block(2)
        + make_arc_record("dns:a.example", b"", version=2)
    )
    _, v1_record, _, v2_record = read_arc(io.BytesIO(arc_bytes))
    assert v1_record[:3] == (
        "http://a.example/x%20y%E9",
        "192.0.2.7",
        "1996-11-04T14:21:00Z",
    )
    assert v1_record[3:] == ("text/html; charset=x", {}, ADVERSARIAL_PAYLOAD)
    assert (
        v2_record.content_type,
        v2_record.middle_fields["Checksum"],
        v2_record.block,
    ) == ("text/html", "fac0", b"")


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["small plan", "large plan"]
)
def test_payloads_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    payloads = {
        "empty": b"",
        "small": b"s" * 99,
        "least": b"l" * 100,
        "tricky": ADVERSARIAL_PAYLOAD,
        "long": bytes(range(256)) * 20_000,
    }
    files = {
        "later.arc": [
            make_version_block(),
            *(
                make_arc_record(f"http://{name}/", HTTP_HEADERS + data, "2001010100")
                for name, data in payloads.items()
            ),
        ],
        "x/first.arc.gz": [
            make_version_block(2),
            *(
                make_arc_record(f"http://{name}/", HTTP_HEADERS + data, version=2)
                for name, data in payloads.items()
            ),
        ],
    }
    report_df, records_df = run_conversion(spark, tmp_path, files)
    assert_rows(report_df.drop("source", "target"), [(1, 2, 0, 3, 0), (1, 5, 0, 0, 0)])
    records_by_id = {row.record_id: row for row in records_df.collect()}
    assert len(records_by_id) == 12 and all(
        row.intact for row in records_by_id.values()
    )
    for row in (row for row in records_by_id.values() if row.url):
        payload = payloads[row.url.split("/")[2]]
        original = records_by_id[row.refers_to or row.record_id]
        assert (row.http_head.encode(), original.payload, original.record_type) == (
            HTTP_HEADERS,
            payload,
            "response",
        )
        assert row.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        assert (row.record_type == "revisit") == (
            row.date == "2001-01-01T00:00:00Z" and len(payload) >= 100
        )

    first_run_files = {
        path: path.read_bytes() for path in Path(tmp_path, "new").rglob("*.gz")
    }
    run_conversion(spark, tmp_path, files)
    assert {
        path: path.read_bytes() for path in Path(tmp_path, "new").rglob("*.*")
    } == first_run_files
    assert sorted(path.name for path in first_run_files) == [
        "first.warc.gz",
        "later.arc.warc.gz",
    ]


def test_identical_records_deduplicate_to_one_response(spark, tmp_path):
    _, records_df = run_conversion(
        spark,
        tmp_path,
        {
            "a.arc": [
                make_version_block(),
                *[make_arc_record("http://a/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD)]
                * 300,
            ]
        },
    )
    assert_rows(
        records_df.groupBy("record_type").count(),
        [("warcinfo", 1), ("response", 1), ("revisit", 299)],
    )


def test_counts_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    valid_record = make_arc_record("ftp://a/", b"data")
    files = {
        "junk.arc": [
            make_version_block(),
            b"junk\nmore junk\n",
            make_arc_record("http://a/", b"x", "19961399000000"),
            valid_record,
        ],
        "cut.arc.gz": [
            make_version_block(),
            valid_record,
            make_arc_record("http://b/", ADVERSARIAL_PAYLOAD)[:-20],
        ],
        "nothing.arc": [],
    }
    report_df, records_df = run_conversion(spark, tmp_path, files)
    assert_rows(report_df.select("resource", "damaged"), [(1, 1), (1, 1)])
    assert_rows(
        records_df.where("url IS NOT NULL").select("content_type", "payload"),
        [("text/html", b"data")] * 2,
    )


def test_modified_record_fails_integrity_check(spark, tmp_path):
    record = build_warc_record({"WARC-Type": "resource"}, b"payload")
    (tmp_path / "a.warc").write_bytes(record + record.replace(b"payload", b"PAYLOAD"))
    assert_rows(
        read_warc(spark, str(tmp_path)).select("payload", "intact"),
        [(b"payload", True), (b"PAYLOAD", False)],
    )


def test_empty_input_directory(spark, tmp_path):
    assert [df.collect() for df in run_conversion(spark, tmp_path, {})] == [[], []]
