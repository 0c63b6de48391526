"""Tests for API pagination, landing zone writes, checkpoints and watermarks."""

import gzip
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.comparison import assert_rows, rows_of
from tests.samples import RUN_TIME, at, make_df, landed, make_page_body, poll, replies
from watchlake.jobs import ingest
from watchlake.operators import marks, paging
from watchlake.schemas import EPOCH_TEXT
from watchlake.sources import landing, state

FULL_PAGE = make_page_body(100)


def read_landed_events(lake) -> list[dict]:
    files = Path(lake.landing).glob("load_date=2024-05-01/*/part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_pagination_stops_at_first_non_full_page(spark):
    pages = [
        *[
            ("short", 1, FULL_PAGE),
            ("short", 2, make_page_body(37)),
            ("short", 3, FULL_PAGE),
        ],
        *[("empty", 1, FULL_PAGE), ("empty", 2, "[]")],
        *[
            ("gap", 0, "[]"),
            ("gap", 1, FULL_PAGE),
            ("gap", 3, FULL_PAGE),
            ("gap", 2**31 - 1, FULL_PAGE),
        ],
        *[("healed", 1, None, 500), ("healed", 1, make_page_body(2))],
        *[("spoiled", 1, FULL_PAGE), ("spoiled", 1, FULL_PAGE, 200, "text/html")],
        ("untracked", 1, FULL_PAGE),
    ]
    api_poll = poll(
        spark, ["short", "short", "empty", "gap", "healed", "spoiled", "silent"], pages
    )
    pagination_df = paging.paginate(api_poll.tracked, api_poll.pages)
    assert_rows(
        paging.summarize_pagination(pagination_df),
        [
            ("short", 2, "short", 137),
            ("empty", 2, "empty", 100),
            ("gap", 2, "missing", 100),
            ("healed", 1, "short", 2),
            ("spoiled", 1, "bad", 0),
            ("silent", 1, "missing", 0),
        ],
    )
    assert paging.get_paginated_events(pagination_df, api_poll.pages).count() == 339


def test_pagination_handles_null_empty_and_duplicate_rows(spark):
    pages = [
        (None, 1, FULL_PAGE),
        (None, 2, "[]"),
        ("", 1, make_page_body(1)),
        ("unpaged", None, FULL_PAGE),
        ("bodiless", 1, None),
    ]
    api_poll = poll(spark, [None, None, "", "unpaged", "bodiless"], pages)
    pagination_df = paging.paginate(
        api_poll.tracked, api_poll.pages.union(api_poll.pages)
    )
    assert_rows(
        paging.summarize_pagination(pagination_df),
        [
            (None, 2, "empty", 100),
            ("", 1, "short", 1),
            ("unpaged", 1, "missing", 0),
            ("bodiless", 1, "bad", 0),
        ],
    )
    assert paging.paginate(api_poll.tracked.limit(0), api_poll.pages).count() == 0


def test_validated_pages_keep_all_failed_attempts_and_follow_only_full_pages(spark):
    pages = [
        *[
            ("healed", 1, None, 500),
            ("healed", 1, "busy", 429),
            ("healed", 1, FULL_PAGE),
        ],
        *[("spoiled", 1, "<p>", 200, "text/html"), ("spoiled", 2, "x" * 300)],
        (None, 1, None),
    ]
    api_poll = poll(spark, ["healed", "spoiled"], pages)
    duplicated_df = api_poll.pages.union(api_poll.pages)
    validated_df = paging.materialize_validated_pages(api_poll.tracked, duplicated_df)
    rejected_df = paging.split_responses(duplicated_df)[1]
    assert_rows(
        validated_df.select("media_id", "page"),
        [("healed", 1), ("healed", 2), ("spoiled", 1), ("spoiled", 2), (None, 1)],
    )
    assert paging.bad_tries(validated_df).dtypes == rejected_df.dtypes
    assert_rows(paging.bad_tries(validated_df), rows_of(rejected_df))


def test_every_response_is_either_accepted_or_rejected(spark):
    pages = replies(
        ("m", 1, "[]"),
        ("m", 2, "[]", 503, None),
        ("m", 3, "[]", 200, None),
        ("m", 4, "\U0001f600" * 300),
    )
    accepted_df, rejected_df = paging.split_responses(
        make_df(spark, "api_pages", pages)
    )
    assert_rows(accepted_df.select("page"), [(1,)])
    assert_rows(
        rejected_df.select("page", "reason", "body_preview"),
        [
            (2, "status", "[]"),
            (3, "content_type", "[]"),
            (4, "body", "\U0001f600" * 200),
        ],
    )


def test_checkpoints_compare_strings_and_watermarks_compare_timestamps(spark):
    timestamps_by_kind = {
        "later": ("2024-01-02T00:00:01Z", None),
        "equal": ("2024-01-02T00:00:00Z", None),
        "fraction": ("2024-01-02T00:00:00.500Z", None),
        "offset": ("2024-01-01T23:30:00-05:00", None),
        "unreadable": ("pending", "2020-01-01T00:00:00Z"),
        "fallback": (None, "2024-01-03T00:00:00Z"),
        "timeless": (None, None),
    }
    schema = "media_id string, kind string, received_at string, created_at string"
    events = make_df(
        spark,
        schema,
        [("m1", kind, *timestamps) for kind, timestamps in timestamps_by_kind.items()],
    )
    watermarks = make_df(
        spark, "ingest_marks", [("m1", at(days=1)), ("m1", at()), ("m1", None)]
    )

    def collect_kinds(df):
        return {row.kind for row in df.collect()}

    assert collect_kinds(
        marks.filter_after_checkpoint_text(events, "2024-01-02T00:00:00Z")
    ) == {"later", "unreadable", "fallback"}
    assert collect_kinds(marks.filter_after_watermarks(events, watermarks)) == {
        "later",
        "fraction",
        "offset",
        "unreadable",
        "fallback",
    }
    assert collect_kinds(
        marks.filter_after_watermarks(events, watermarks, lookback=timedelta(hours=1))
    ) == set(timestamps_by_kind) - {"timeless"}


def test_events_land_with_all_fields_and_ingestion_metadata(spark, lake):
    source_event = {
        "received_at": "2024-04-30T00:00:00Z",
        "percent_viewed": 7.5,
        "media_name": "stale",
        "new": {"a": [1]},
    }
    api_poll = poll(
        spark,
        ["m1"],
        [("m1", 1, json.dumps([source_event, {}], indent=2))],
        [("m1", 200, '{"name": "Intro"}')],
    )
    assert state.read_checkpoint(spark, lake) == EPOCH_TEXT
    ingest.ingest_since_checkpoint(api_poll, lake, RUN_TIME)
    metadata = {
        "target_media_id": "m1",
        "media_name": "Intro",
        "extracted_at": "2024-05-01T03:00:00Z",
    }
    assert read_landed_events(lake) == [source_event | metadata]
    assert state.read_checkpoint(spark, lake) == "2024-05-01T03:00:00Z"


def test_same_day_rerun_appends_only_new_events(spark, lake):
    ingest.ingest_since_checkpoint(
        poll(spark, ["m1"], [("m1", 1, make_page_body(3))]), lake, RUN_TIME
    )
    pages = [
        ("m1", 1, make_page_body(3)),
        ("m2", 1, make_page_body(2, first=datetime(2024, 5, 1, 4))),
    ]
    ingest.ingest_since_checkpoint(
        poll(spark, ["m1", "m2"], pages), lake, RUN_TIME + timedelta(hours=2)
    )
    assert (
        sorted(event["target_media_id"] for event in read_landed_events(lake))
        == ["m1"] * 3 + ["m2"] * 2
    )


def test_checkpoint_does_not_advance_if_landing_fails(spark, lake, failing):
    with failing(landing, "append_event_texts"):
        ingest.ingest_since_checkpoint(
            poll(spark, ["m1"], [("m1", 1, make_page_body(3))]), lake, RUN_TIME
        )
    assert state.read_checkpoint(spark, lake) == EPOCH_TEXT


def test_failed_page_is_logged_and_blocks_only_its_media_watermark(spark, lake):
    pages = [
        ("m1", 1, FULL_PAGE),
        ("m1", 2, "x" * 300, 500),
        ("m2", 1, make_page_body(2)),
    ]
    progress = ingest.ingest_since_marks(
        poll(spark, ["m1", "m2"], pages, [("m2", 404, "gone")]), lake, RUN_TIME
    )
    latest_event_time = at(days=116) + timedelta(seconds=1)
    assert_rows(
        progress,
        [("m1", None, 100, True, None), ("m2", None, 2, False, latest_event_time)],
    )
    assert_rows(state.read_high_water_marks(spark, lake), [("m2", latest_event_time)])
    assert len(read_landed_events(lake)) == 102
    rejected_df = spark.read.parquet(lake.rejected_replies).select(
        "media_id", "page", "status", "body_preview"
    )
    assert_rows(rejected_df, [("m1", 2, 500, "x" * 200), ("m2", None, 404, "gone")])


def test_failure_before_saving_watermarks_loses_no_events(spark, lake, failing):
    api_poll = poll(spark, ["m1"], [("m1", 1, make_page_body(3))])
    with failing(state, "append_marks"):
        ingest.ingest_since_marks(api_poll, lake, RUN_TIME)
    assert (
        len(read_landed_events(lake)) == 3
        and state.read_high_water_marks(spark, lake).isEmpty()
    )
    ingest.ingest_since_marks(api_poll, lake, RUN_TIME)
    assert len({event["received_at"] for event in read_landed_events(lake)}) == 3
    assert state.read_high_water_marks(spark, lake).count() == 1


def test_watermark_recovery_is_monotonic_and_idempotent(spark, lake):
    later_watermark = at(days=9).replace(tzinfo=timezone.utc)
    state.append_marks(
        make_df(spark, "ingest_marks", [("behind", at()), ("ahead", later_watermark)]),
        lake,
    )
    tracked_media = make_df(spark, "tracked_media", [("behind",), ("ahead",)])
    events = make_df(
        spark,
        "landing_events",
        [landed("behind", when=at(5)), landed("ahead"), landed("untracked")],
    )
    ingest.recover_watermarks(tracked_media, events, lake)
    assert (
        ingest.recover_watermarks(tracked_media, events, lake)
        .where("advanced")
        .isEmpty()
    )
    assert_rows(
        state.read_high_water_marks(spark, lake),
        [("behind", at()), ("behind", at(5)), ("ahead", at(days=9))],
    )


def test_landed_rows_round_trip_and_are_never_overwritten(spark, lake):
    names = [None, "", ' "a",\\ \r\n\u2028\U0001f600 ', "\x00"]
    events = make_df(
        spark,
        "landing_events",
        [landed(media_name=name, device={"platform": name}) for name in names],
    )
    landing.append_events(events, lake.landing)
    landing.append_events(events, lake.landing)
    actual_df = landing.read_events(spark, lake.landing).select(*events.columns)
    assert sorted(map(repr, rows_of(actual_df))) == sorted(
        map(repr, rows_of(events) * 2)
    )
    assert (Path(lake.landing) / f"load_date={date(2024, 4, 1)}").is_dir()


def test_landing_files_are_compressed_and_respect_max_events_per_file(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(landing, "EVENTS_PER_FILE", 200)
    events = make_df(
        spark, "landing_events", [landed(visitor=f"v{key}") for key in range(500)]
    )
    landing.append_events(events.coalesce(1), lake.landing)
    compressed = [file.read_bytes() for file in Path(lake.landing).rglob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert sorted(len(content.splitlines()) for content in decompressed) == [
        100,
        200,
        200,
    ]
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 5
    assert landing.read_documents(spark, lake.landing).distinct().count() == 500
