"""Tests for incremental lake updates: parity with a full refresh, minimal rewrites and failure recovery."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.comparison import assert_rows, get_executed_plan, rows_of
from tests.samples import RUN_TIME, at, event, poll, write_files
from watchlake.jobs import daily, increments, medallion, merges, publish, releases
from watchlake.operators.star import Selection
from watchlake.plans.dataset import generate_database_name
from watchlake.sources import landing

FIRST, SECOND = "2024-04-01", "2024-04-02"
FIRST_LOAD = {
    f"load_date={FIRST}/a.json": [
        event(percent=10),
        event("m2", when=at(days=1)),
        event(visitor=None, when=""),
    ],
}
SECOND_LOAD_FIELDS = {"extracted_at": "2024-04-02T02:00:00Z", "media_name": "Renamed"}
# The HTML content simulates a corrupt file.
SECOND_LOAD = {
    f"load_date={SECOND}/a.json": [
        event(percent=20, **SECOND_LOAD_FIELDS),
        event(visitor="v2", when=at(days=2), **SECOND_LOAD_FIELDS),
    ],
    f"load_date={SECOND}/b.json": "<html>",
}


def update(spark, lake, files=None, **options):
    write_files(lake.landing, files or {})
    return increments.update_tiers(spark, lake, RUN_TIME, **options)


def list_fact_files(lake) -> set[Path]:
    return set(Path(lake.gold_table("fact_media_engagement")).rglob("*.parquet"))


def test_updates_write_only_affected_partitions_and_match_full_refresh(spark, lake):
    assert update(spark, lake, FIRST_LOAD, mask_addresses=True) == [FIRST]
    files_before = list_fact_files(lake)
    assert update(spark, lake, SECOND_LOAD, mask_addresses=True) == [SECOND]
    assert update(spark, lake) == []
    assert {
        file.parent.parent.name for file in files_before ^ list_fact_files(lake)
    } == {"day=2024-01-01", "day=2024-01-03"}

    star = publish.read_star(spark, lake)
    assert_rows(
        star.media.select("media_id", "title"), [("m1", "Renamed"), ("m2", "Intro")]
    )
    assert_rows(star.visitors, [(key, "192.0.2.0", "US") for key in ("v1", "v2", None)])
    assert_rows(
        medallion.read_corrupt_files(spark, lake),
        [(f"load_date={SECOND}/b.json", "<html>")],
    )
    single_day_df = star.where(Selection(date(2024, 1, 1), date(2024, 1, 1))).plays()
    assert_rows(single_day_df, [("m1", "v1", at(), 1, 1.0, 45, 20.0)])
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 2024-01-01",
        get_executed_plan(single_day_df),
    )

    incremental_plays = rows_of(star.plays())
    assert_rows(medallion.refresh_all(spark, lake, RUN_TIME).plays(), incremental_plays)
    with pytest.raises(ValueError, match="rebuilt table"):
        update(spark, lake)
    assert_rows(publish.read_star(spark, lake).plays(), incremental_plays)


def test_updates_match_full_refresh_regardless_of_load_order_and_path(spark, lake):
    latest_event = event(visitor="mover", when=at(days=9), ip="192.0.2.9", country="DE")
    update(
        spark,
        lake,
        SECOND_LOAD
        | {
            "load_date=2024-04-03/a.json": [
                latest_event,
                event(visitor="tied", ip="192.0.2.8"),
            ]
        },
    )
    assert update(spark, lake, FIRST_LOAD) == [FIRST]
    late_files = {
        f"load_date={FIRST}/added.json": [
            event("added", "mover", at(days=3), country="FR")
        ],
        f"old/load_date={SECOND}/nested.json": [
            event(visitor="tied", ip="192.0.2.2", **SECOND_LOAD_FIELDS)
        ],
        "loose.json": [event("loose")],
        "load_date=2024-02-30/a.json": [event("no such day")],
    }
    assert update(spark, lake, late_files) == [None, FIRST, SECOND]
    assert update(spark, lake) == []

    releases.register_gold(spark, lake, database := generate_database_name())
    star = publish.registered_star(spark, database)
    plays = rows_of(star.plays())
    visitors = rows_of(star.visitors)
    assert len(plays) == 9 and {
        ("mover", "192.0.2.9", "DE"),
        ("tied", "192.0.2.2", "US"),
    } <= set(visitors)
    assert_rows(star.media.where("media_id = 'm1'").select("title"), [("Renamed",)])
    refreshed_star = medallion.refresh_all(spark, lake, RUN_TIME)
    assert_rows(refreshed_star.plays(), plays)
    assert_rows(refreshed_star.visitors, visitors)


def test_overwritten_file_with_same_size_is_reprocessed(spark, lake):
    for visitor in ("v1", "v2"):
        assert update(
            spark, lake, {f"load_date={FIRST}/a.json": [event(visitor=visitor)]}
        ) == [FIRST]
    assert ("v2",) in rows_of(publish.read_star(spark, lake).fact.select("visitor_id"))


@pytest.mark.parametrize(
    "owner, step", [(merges, "merge_sightings"), (merges, "follow_silver_in_fact")]
)
def test_failed_update_is_completed_by_next_run(spark, lake, failing, owner, step):
    update(spark, lake, FIRST_LOAD)
    with failing(owner, step):
        update(spark, lake, SECOND_LOAD)
    assert update(spark, lake, {"load_date=2024-04-03/a.json": []}) == [
        SECOND,
        "2024-04-03",
    ]
    records = (
        publish.read_star(spark, lake)
        .records()
        .select("visitor_id", "watched_percent", "country")
    )
    assert_rows(
        records,
        [
            ("v1", 20.0, "US"),
            ("v1", 50.0, "US"),
            (None, 50.0, "US"),
            ("v2", 50.0, "US"),
        ],
    )


@pytest.mark.parametrize(
    "files",
    [{}, {f"load_date={FIRST}/a.json": []}, {"load_date=2024-02-30/a.json": []}],
    ids=["no load", "empty load", "no day"],
)
def test_lake_without_events_has_empty_gold_tables(spark, lake, files):
    write_files(lake.landing, files)
    assert daily.run_day(
        poll(spark, [], []), lake, generate_database_name(), RUN_TIME, incremental=True
    ).isEmpty()
    assert publish.read_star(spark, lake).records().isEmpty()


def test_update_lists_and_reads_page_files_on_executors(spark, lake, monkeypatch):
    formats, original_load = [], DataFrameReader.load

    def spy_load(reader, path=None, format=None, *args, **options):
        formats.append(format)
        return original_load(reader, path, format, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    assert update(spark, lake, FIRST_LOAD) == [FIRST]
    assert medallion.read_bronze(spark, lake).count() == 3
    assert formats and "binaryFile" not in formats


def test_spark_reader_fallback_returns_same_loads_and_documents(
    spark, lake, monkeypatch
):
    edge_case_paths = [
        "loose %41+.json",
        f"old/load_date={SECOND}/a.json",
        "_kept=1/a.json",
        "_hidden/a.json",
        ".a.json",
    ]
    write_files(
        lake.landing,
        FIRST_LOAD
        | SECOND_LOAD
        | dict.fromkeys(edge_case_paths, [event()])
        | {"empty.json": ""},
    )

    def read_loads_and_documents():
        read_args = [(None, False), ([SECOND], False), ([SECOND, None], True)]
        documents = [
            sorted(rows_of(landing.read_documents(spark, lake.landing, *args)))
            for args in read_args
        ]
        return landing.list_loads(spark, lake.landing), documents

    executor_result = read_loads_and_documents()
    monkeypatch.setattr("watchlake.sources.small_files.is_supported", lambda *_: False)
    assert executor_result == read_loads_and_documents()
