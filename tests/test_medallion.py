"""Tests for the medallion pipeline, from landing files to gold tables and their readers."""

import json
from datetime import date, datetime

import pytest

from tests.comparison import assert_rows, rows_of
from tests.samples import (
    RUN_TIME,
    at,
    event,
    make_df,
    landed,
    make_page_body,
    poll,
    text,
    write_files,
)
from watchlake.functions.times import date_range
from watchlake.jobs import daily, medallion, publish
from watchlake.lake import Lake
from watchlake.operators import bronze, silver
from watchlake.plans.dataset import generate_database_name
from watchlake.schemas import WRAPPER_FIELD
from watchlake.sources import landing, state
from watchlake.sources.archive import restore_files

# Simulates a truncated file.
TRUNCATED_JSON = json.dumps([event("lost"), event("lost")])[:-20]


def test_bronze_preserves_all_fields_from_both_layouts(spark, lake):
    extra_fields = {
        "chapters": [1, 2],
        "Country": "shadow",
        "a.b c": 1,
        "load_date": "own",
    }
    write_files(
        lake.landing,
        {
            "load_date=2024-05-02/a.json": [event("bare", **extra_fields)],
            "load_date=2024-05-02/part-00001-x_events_page_1.json": {
                WRAPPER_FIELD: [event("wrapped", chapters="none")]
            },
            "loose.json": [event("loose")],
        },
    )
    landing.append_events(
        make_df(spark, "landing_events", [landed("line")]), lake.landing
    )
    bronze_df = medallion.load_bronze(spark, lake, RUN_TIME)
    assert_rows(
        bronze_df.select("target_media_id", "other_fields.chapters", "load_date"),
        [
            ("bare", "[1,2]", date(2024, 5, 2)),
            ("wrapped", "none", date(2024, 5, 2)),
            ("loose", None, None),
            ("line", None, date(2024, 4, 1)),
        ],
    )
    bare_array_row = bronze_df.where(
        "source_file = 'load_date=2024-05-02/a.json'"
    ).first()
    assert bare_array_row.other_fields == {
        "chapters": "[1,2]",
        "Country": "shadow",
        "a.b c": "1",
        "load_date": "own",
    }


def test_any_landed_field_can_be_read_as_typed_column(spark):
    landed_events = [
        {"ip": "x", "rare": 1, "device": {"mobile": True}},
        {"rare": "no number", "chapters": [1, 2]},
    ]
    documents = make_df(
        spark, landing.DOCUMENTS, [("a.json", json.dumps(landed_events))]
    )
    bronze_df = bronze.to_bronze_rows(
        bronze.explode_document_events(bronze.judge_documents(documents))
    )
    typed_df = bronze.bronze_to_landed(
        bronze_df,
        "ip string, rare int, device struct<mobile: boolean>, chapters array<int>",
    )
    assert rows_of(typed_df) == [
        ("x", 1, {"mobile": True}, None),
        (None, None, None, [1, 2]),
    ]


def test_typed_events_round_trip_through_bronze_schema(spark):
    tv_event = landed(embed_url="", device={"platform": "tv", "mobile": False})
    events = make_df(spark, "landing_events", [landed(), tv_event])
    assert rows_of(bronze.bronze_to_landed(bronze.landed_to_bronze(events))) == rows_of(
        events
    )


def test_validation_splits_files_into_valid_and_quarantine_tables(spark, tmp_path):
    files = [
        ("a.json", json.dumps([event(), event()])),
        ("cut.json", TRUNCATED_JSON),
        ("blank.json", "\n"),
    ]
    valid_path = str(tmp_path / "valid")
    quarantine_path = str(tmp_path / "quarantine")
    validation_results = medallion.validate_documents(
        make_df(spark, landing.DOCUMENTS, files), valid_path, quarantine_path, RUN_TIME
    )
    assert_rows(
        validation_results,
        [
            ("a.json", "valid", 2),
            ("cut.json", "corrupt", 0),
            ("blank.json", "blank", 0),
        ],
    )
    assert_rows(
        spark.read.parquet(valid_path).select("source_file", "target_media_id"),
        [("a.json", "m1")] * 2,
    )
    assert_rows(spark.read.parquet(quarantine_path), [("cut.json", TRUNCATED_JSON)])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_corrupt_files_are_quarantined_and_excluded_from_plays(
    spark, tmp_path, table_format
):
    lake = Lake(str(tmp_path), table_format)
    events = [
        event(percent=80),
        event(percent=50, extracted_at="2024-04-02T02:00:00Z"),
        event(visitor=None, when=""),
    ]
    write_files(
        f"{lake.landing}/load_date=2024-05-02",
        {"a.json": events, "cut.json": TRUNCATED_JSON, "blank.json": " "},
    )
    medallion.refresh_all(spark, lake, RUN_TIME, mask_addresses=True)
    star = publish.read_star(spark, lake)
    assert_rows(
        star.plays(),
        [("m1", "v1", at(), 1, 1.0, 45, 50.0), ("m1", None, None, 1, 1.0, 45, 50.0)],
    )
    assert_rows(star.media, [("m1", "Intro", "On-Site Embedded Channel", at())])
    assert_rows(star.visitors, [("v1", "192.0.2.0", "US"), (None, "192.0.2.0", "US")])
    assert_rows(
        medallion.read_corrupt_files(spark, lake),
        [("load_date=2024-05-02/cut.json", TRUNCATED_JSON)],
    )


def test_full_refresh_overwrites_rows_and_schema_and_defaults_missing_fields(
    spark, lake
):
    spark.range(1).toDF("retired").write.parquet(lake.bronze)
    write_files(
        lake.landing, {"load_date=2024-05-02/a.json": [event("old", retired=1)]}
    )
    medallion.refresh_all(spark, lake, RUN_TIME)
    legacy_event = {
        "target_media_id": "new",
        "visitor_id": "v9",
        "percent_watched": 5,
        "country": None,
    }
    write_files(
        lake.landing, {"load_date=2024-05-02/a.json": [legacy_event, legacy_event]}
    )
    star = medallion.refresh_all(spark, lake, RUN_TIME)
    assert "retired" not in spark.read.parquet(lake.bronze, mergeSchema=True).columns
    assert (
        medallion.read_bronze(spark, lake)
        .where("map_contains_key(other_fields, 'retired')")
        .isEmpty()
    )
    assert_rows(
        star.plays(),
        [("new", "anonymous_visitor", datetime(2024, 5, 1, 3), 1, 1.0, 45, 100.0)],
    )
    assert_rows(star.visitors, [("anonymous_visitor", "127.0.0.1", None)])


def test_defaults_and_percent_scale_are_configurable(spark):
    conformed_df = silver.conform(
        make_df(spark, "percent_viewed double", [(0.25,)]),
        RUN_TIME,
        {"country": "DE"},
        100,
    )
    assert_rows(
        conformed_df.select("media_id", "country", "watched_percent"),
        [("unknown_media", "DE", 25.0)],
    )


def test_empty_landing_zone_preserves_tables_unless_allow_empty(spark, lake):
    assert medallion.refresh_all(spark, lake, RUN_TIME).fact.isEmpty()
    write_files(lake.landing, {"a.json": [event()]})
    medallion.refresh_all(spark, lake, RUN_TIME)
    write_files(lake.landing, {"a.json": "", "b.json": []})
    for allow_empty, expected_count in [(False, 1), (True, 0)]:
        assert medallion.refresh_all(
            spark, lake, RUN_TIME, allow_empty=allow_empty
        ).fact.isEmpty()
        assert (
            publish.read_star(spark, lake).fact.count()
            == medallion.read_bronze(spark, lake).count()
            == expected_count
        )


def test_legacy_events_are_recovered_as_distinct_plays(spark, lake):
    def make_legacy_event(visitor):
        return {
            "target_media_id": "m1",
            "visitor_id": visitor,
            "created_at": text(at()),
            "percent_watched": 5,
        }

    write_files(
        lake.landing,
        {
            "a.json": [
                event(),
                make_legacy_event("v1"),
                make_legacy_event("v2"),
                make_legacy_event("v2"),
                make_legacy_event(None),
            ]
        },
    )
    for _ in range(2):
        recovered_df = medallion.recover_legacy_plays(spark, lake, RUN_TIME)
        assert_rows(
            recovered_df.select("visitor_id", "watched_percent"),
            [("v2", 5.0), (None, 5.0)],
        )
    assert_rows(
        publish.read_star(spark, lake).fact.select("visitor_id", "date"),
        [(key, at()) for key in ("v1", "v2", None)],
    )
    assert medallion.read_bronze(spark, lake).where("visitor_key IS NULL").count() == 4


def test_backfill_overwrites_only_partitions_with_events(spark, lake):
    write_files(
        lake.landing,
        {f"load_date=2024-05-0{day}/a.json": [event("old")] for day in (1, 2, 3)},
    )
    medallion.load_bronze(spark, lake, RUN_TIME)
    updates_by_day = {
        1: [event("outside")],
        2: [event("new", added="yes")],
        3: TRUNCATED_JSON,
    }
    write_files(
        lake.landing,
        {
            f"load_date=2024-05-0{day}/a.json": content
            for day, content in updates_by_day.items()
        },
    )
    for _ in range(2):
        medallion.backfill_bronze(
            spark, lake, date_range(date(2024, 5, 2), date(2024, 5, 4)), RUN_TIME
        )
        assert_rows(
            medallion.read_bronze(spark, lake).selectExpr(
                "day(load_date)", "target_media_id", "other_fields.added"
            ),
            [(1, "old", None), (2, "new", "yes"), (3, "old", None)],
        )


def test_backfill_raises_on_read_error(spark, lake):
    write_files(
        lake.landing,
        {
            f"load_date=2024-05-02/{landing.LINES_FOLDER}/part-0.json.gz": "not compressed at all"
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        medallion.backfill_bronze(spark, lake, [date(2024, 5, 2)], RUN_TIME)


def test_restored_files_stay_in_landing_zone_and_keep_their_names(spark, tmp_path):
    landing_path = str(tmp_path / "the zone")
    reserved_path = f"load_date=2024-05-02/{landing.LINES_FOLDER}/part-00000-a.json"
    archive = [
        (name, "[]")
        for name in [
            reserved_path,
            "../up.json",
            "a/_b.json",
            "a/.c:d 100%.json",
            "\u00e9+%41.json",
        ]
    ]
    restore_files(make_df(spark, landing.DOCUMENTS, archive).coalesce(1), landing_path)
    assert [path.name for path in tmp_path.iterdir()] == ["the zone"]
    assert_rows(landing.read_documents(spark, landing_path), archive)


@pytest.mark.parametrize(
    "owner, step",
    [
        (state, "save_checkpoint"),
        (medallion, "write_release"),
        (publish, "registered_star"),
    ],
)
def test_daily_run_can_be_retried_after_failure_in_any_stage(
    spark, lake, failing, owner, step
):
    write_files(lake.landing, {"load_date=2024-04-01/a.json": [event()]})
    api_poll = poll(spark, ["m2"], [("m2", 1, make_page_body(3))])
    database = generate_database_name()
    with failing(owner, step):
        daily.run_day(api_poll, lake, database, RUN_TIME)
    assert spark.catalog.databaseExists(database) == (owner is publish)
    trend = daily.run_day(api_poll, lake, database, RUN_TIME)
    assert rows_of(trend) == [(date(2024, 1, 1), 1, 1, 1), (date(2024, 4, 26), 3, 1, 1)]
