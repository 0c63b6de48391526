"""Test streaming jobs with late events, restarts and replayed batches."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_rows
from tests.samples import (
    EXTREME_TIMESTAMPS,
    at,
    event,
    make_df,
    landed,
    make_page_body,
    replies,
    write_files,
)
from watchlake.jobs import medallion
from watchlake.schemas import DATASET_TABLES
from watchlake.sources import change_log, landing, merge_target, tables
from watchlake.streaming import intake, totals, visitors
from watchlake.streaming.dimensions import join_dimension
from watchlake.streaming.runner import start_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a callable that appends any given rows to a source directory and runs a stream until all input is processed."""
    source_dir = str(tmp_path / "inbox")

    def append_and_process(start, *rows, table="landing_events"):
        if rows:
            tables.append_rows(make_df(spark, table, rows).coalesce(1), source_dir)
        start(
            spark.readStream.schema(DATASET_TABLES[table]).parquet(source_dir)
        ).awaitTermination()

    return append_and_process


def test_bronze_ingests_each_file_exactly_once(spark, lake):
    def run_stream():
        intake.start_bronze_append(spark, lake).awaitTermination()

    # The HTML content simulates a corrupt file.
    write_files(
        lake.landing,
        {
            "load_date=2024-05-02/part-00001-a": [event(new=1), event()],
            "b.json": "<html>",
        },
    )
    run_stream()
    # Simulate a crash between writing a batch and committing it to the checkpoint.
    for commit in Path(lake.stream_state("bronze"), "commits").iterdir():
        commit.unlink()
    run_stream()
    landing.append_events(
        make_df(spark, "landing_events", [landed("m2")]), lake.landing
    )
    run_stream()
    run_stream()
    bronze_df = medallion.read_bronze(spark, lake).where(
        "bronze_ingested_at IS NOT NULL"
    )
    assert_rows(
        bronze_df.select("load_date", "target_media_id", "other_fields.new"),
        [
            (date(2024, 5, 2), "m1", "1"),
            (date(2024, 5, 2), "m1", None),
            (date(2024, 4, 1), "m2", None),
        ],
    )
    assert_rows(medallion.read_corrupt_files(spark, lake), [("b.json", "<html>")])


def test_new_file_with_old_modification_time_is_loaded(spark, lake):
    for name, mtime in [("new.json", time.time()), ("old.json", 86_400)]:
        write_files(lake.landing, {name: [event()]})
        os.utime(f"{lake.landing}/{name}", (mtime, mtime))
        intake.start_bronze_append(spark, lake).awaitTermination()
    assert_rows(
        spark.read.parquet(lake.bronze).select("source_file"),
        [("new.json",), ("old.json",)],
    )


def test_backlog_is_processed_in_bounded_batches(spark, lake):
    write_files(lake.landing, {f"{i}.json": [event()] for i in range(3)})
    batch_sizes = []
    documents_df = landing.stream_documents(spark, lake.landing, batch_bytes=1)
    start_stream(
        documents_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        lake.stream_state("sizes"),
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_responses_are_ingested_or_rejected_exactly_once(spark, lake, deliver, failing):
    def start(stream):
        return intake.start_api_events(
            stream,
            make_df(spark, "media_replies", [(1, "m1", 200, '{"name": "A"}')]),
            lake,
        )

    first_page, malformed_page, last_page = replies(
        ("m1", 1, make_page_body(2)), ("m1", 2, "[", 200), ("m2", 9, make_page_body(1))
    )
    with failing(intake, "write_batch", tables.write_batch):
        deliver(start, first_page, malformed_page, table="api_pages")
    deliver(start, last_page, table="api_pages")
    events_df = spark.read.parquet(lake.streamed_events).select(
        "request_id", "event_no", "media_name"
    )
    assert_rows(events_df, [(0, 1, "A"), (0, 2, "A"), (2, 1, "Unknown Title")])
    assert_rows(
        spark.read.parquet(lake.rejected_replies).select("reason", "body_preview"),
        [("body", "[")],
    )


def test_silver_drops_late_duplicates(spark, lake, deliver, failing):
    def start(stream):
        return intake.start_silver_dedup(stream, lake)

    same_surrogate_key = [
        landed(visitor=None, when="x"),
        landed(visitor="x", when=None),
    ]
    with failing(intake, "write_batch", tables.write_batch):
        deliver(start, landed(), landed(), *same_surrogate_key)
    deliver(
        start,
        landed(percent="99", load=30),
        landed(visitor="late", when=at(days=-400), load=30),
    )
    silver_df = spark.read.parquet(lake.silver).select("visitor_id", "watched_percent")
    assert_rows(silver_df, [("v1", 50.0), (None, 50.0), ("x", 50.0), ("late", 50.0)])


@pytest.mark.parametrize(
    "stop",
    [
        (merge_target, "write_table"),
        (merge_target, "replace_partitions", tables.replace_partitions),
        (merge_target.MergeTarget, "rewrite", merge_target.MergeTarget.rewrite),
    ],
    ids=["before staging", "while publishing", "after publishing"],
)
def test_replayed_batch_is_counted_once(spark, lake, deliver, failing, stop):
    def start(stream):
        return totals.start_daily_trend(stream, lake)

    deliver(
        start, landed(), landed(when="pending"), landed(visitor=None, when=at(days=400))
    )
    with failing(*stop):
        deliver(start, landed(), landed("m2"), landed(visitor="v2"))
    deliver(start)
    assert_rows(
        totals.DAILY_TREND.read(spark, lake),
        [(date(2024, 1, 1), 3, 2), (date(2025, 2, 4), 1, 0)],
    )


def test_each_revision_retracts_previous_watched_percent(spark, lake, deliver):
    media_df = make_df(
        spark, "stored_media", [("m1", "Intro"), ("m2", "Intro"), ("m3", None)]
    )
    steps = [
        (
            [
                landed(percent="10", load=2),
                landed("m2", percent="100"),
                landed("m3"),
                landed("m4"),
            ],
            55.0,
        ),
        ([landed(percent="30", load=3), landed("m2", percent="0")], 65.0),
        ([landed(percent="90", load=1)], 65.0),
        ([landed(percent="n/a", load=4)], 100.0),
        ([landed(percent="0", load=4)], 50.0),
    ]
    for rows, expected_mean in steps:
        deliver(
            lambda stream: totals.start_video_performance(stream, media_df, lake), *rows
        )
        assert_rows(
            totals.VIDEO_PERFORMANCE.read(spark, lake), [("Intro", 2, 1, expected_mean)]
        )


@pytest.mark.parametrize("extreme", ["1e18", "-1.7e308"])
def test_retracting_extreme_percent_causes_no_precision_loss(
    spark, lake, deliver, extreme
):
    media_df = make_df(spark, "stored_media", [("m1", "Intro")])
    for row in (
        landed(percent=extreme),
        landed(visitor="v2", percent="40"),
        landed(percent="20", load=2),
    ):
        deliver(
            lambda stream: totals.start_video_performance(stream, media_df, lake), row
        )
    assert totals.VIDEO_PERFORMANCE.read(spark, lake).first().avg_watched_pct == 30.0


@pytest.mark.parametrize(
    "start, table",
    [
        (visitors.start_visitor_loyalty, visitors.VISITOR_LOYALTY),
        (visitors.start_viewing_sessions, visitors.VIEWING_SESSIONS),
    ],
    ids=["loyalty", "sessions"],
)
def test_batch_appends_only_changed_rows_until_compaction(
    spark, lake, deliver, failing, monkeypatch, start, table
):
    table_dir = Path(lake.gold_table(table.name))
    start = partial(start, lake=lake)
    deliver(start, *(landed(visitor=f"v{key}") for key in range(300)))
    initial_files = set(table_dir.rglob("*.parquet"))
    with failing(change_log, "append_rows", tables.append_rows):
        deliver(start, landed(when=at(1)))
    assert (
        initial_files < set(table_dir.rglob("*.parquet"))
        and spark.read.parquet(str(table_dir)).count() == 301
    )

    monkeypatch.setattr(change_log, "MIN_COMPACTION_BYTES", 0)
    with failing(merge_target, "replace_partitions", tables.replace_partitions):
        deliver(start)
    assert_rows(table.read(spark, lake).groupBy("plays").count(), [(1, 299), (2, 1)])
    deliver(start)
    assert_rows(table.read(spark, lake).groupBy("plays").count(), [(1, 299), (2, 1)])
    assert spark.read.parquet(f"{table_dir}/part=recent").count() == 1


def test_dimension_too_large_to_broadcast_uses_salted_join(spark):
    fact_df = make_df(
        spark,
        "media_id string, number int",
        [("m1", number) for number in range(99)] + [("m2", 0)],
    )
    joined_df = join_dimension(
        fact_df,
        make_df(spark, "media_id string, title string", [("m1", "A")]),
        "media_id",
        0,
    )
    assert_rows(joined_df, [("m1", number, "A") for number in range(99)])


def test_late_events_update_visitor_return_time(spark, lake, deliver):
    steps = [
        ([landed(when=at(9))], ("v1", 1, False, at(9), None, at(9))),
        ([landed(when=at(9)), landed(when=None)], ("v1", 2, True, at(9), None, at(9))),
        (
            [landed(when=at(1)), landed("m2", when=at(1)), landed(when=at(5))],
            ("v1", 5, True, at(1), at(1), at(9)),
        ),
    ]
    for rows, expected_row in steps:
        deliver(lambda stream: visitors.start_visitor_loyalty(stream, lake), *rows)
        assert_rows(visitors.VISITOR_LOYALTY.read(spark, lake), [expected_row])


def test_late_event_merges_sessions_that_ended_days_apart(spark, lake, deliver):
    def start(stream):
        return visitors.start_viewing_sessions(stream, lake)

    long_session_events = [landed(when=at(30 * step)) for step in range(1, 150)]
    deliver(start, landed(when=at(-30)), *long_session_events)
    assert visitors.VIEWING_SESSIONS.read(spark, lake).count() == 2
    deliver(start, landed(when=at(0)), long_session_events[0])
    assert_rows(
        visitors.VIEWING_SESSIONS.read(spark, lake),
        [("v1", at(-30), at(30 * 149), 151)],
    )


def test_session_stream_handles_extreme_timestamps(spark, lake, deliver):
    for media_id in ("m1", "m2"):
        rows = [landed(media_id, when=timestamp) for timestamp in EXTREME_TIMESTAMPS]
        deliver(lambda stream: visitors.start_viewing_sessions(stream, lake), *rows)
    assert_rows(visitors.VIEWING_SESSIONS.read(spark, lake).select("plays"), [(2,)] * 4)


def test_stream_keeps_running_with_processing_time_trigger(spark, lake):
    query = intake.start_bronze_append(
        spark, lake, trigger={"processingTime": "200 milliseconds"}
    )
    try:
        for expected_count in (1, 2):
            landing.append_events(
                make_df(spark, "landing_events", [landed()]), lake.landing
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert spark.read.parquet(lake.bronze).count() == expected_count
    finally:
        query.stop()


def test_checkpoint_does_not_track_individual_page_files(spark, lake):
    file_names = [f"load_date=2024-05-0{1 + i % 3}/page {i}+.json" for i in range(300)]
    hidden_files = [
        ".page.json",
        "_temporary/page.json",
        "load_date=2024-05-01/_page.json",
        "page.json._COPYING_",
    ]
    for new_files in (file_names[:200] + hidden_files, file_names[200:], []):
        write_files(lake.landing, {name: [event()] for name in new_files})
        intake.start_bronze_append(spark, lake).awaitTermination()
    assert_rows(
        medallion.read_bronze(spark, lake).select("source_file"),
        [(name,) for name in file_names],
    )
    source_logs = Path(lake.stream_state("bronze"), "sources").glob("*/[0-9]*")
    assert (
        0
        < sum(log.read_text().count('"path"') for log in source_logs)
        <= 2 * spark.sparkContext.defaultParallelism
    )


def test_checkpoint_created_with_native_file_listing_resumes_with_it(
    spark, lake, monkeypatch
):
    write_files(lake.landing, {"a.json": [event()]})
    with monkeypatch.context() as patch:
        patch.setattr("watchlake.sources.small_files.is_supported", lambda *_: False)
        intake.start_bronze_append(spark, lake).awaitTermination()
    write_files(lake.landing, {"b.json": [event()]})
    intake.start_bronze_append(spark, lake).awaitTermination()
    assert_rows(
        medallion.read_bronze(spark, lake).select("source_file"),
        [("a.json",), ("b.json",)],
    )


def test_running_stream_discovers_new_page_files(spark, lake):
    query = intake.start_bronze_append(
        spark, lake, trigger={"processingTime": "200 milliseconds"}
    )
    try:
        write_files(lake.landing, {"a.json": [event()]})
        deadline = time.monotonic() + 120
        while (
            medallion.read_bronze(spark, lake).isEmpty() and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        assert_rows(
            medallion.read_bronze(spark, lake).select("source_file"), [("a.json",)]
        )
    finally:
        query.stop()
