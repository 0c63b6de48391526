"""Test reports against small, hand-computed examples, since reference SQL could repeat a query's bug."""

import json
from datetime import date

import pytest

from tests.comparison import assert_rows, rows_of
from tests.samples import (
    RUN_TIME,
    at,
    make_df,
    landed,
    make_play,
    replies,
    text,
    write_dataset,
)
from watchlake.cli import discover_queries
from watchlake.operators import marks

NAN = float("nan")
NEW_YEAR = text(at())

STAR_TABLES = {
    "stored_plays": [
        make_play("m1", "v1", "2024-01-01T01:00:00+02:00", 10.0, count=2),
        make_play("m2", "v1", "2023-12-31T23:30:00Z", NAN),
        make_play("m1", "", "pending", 120.0),
        make_play(None, None, at(days=1), None),
        make_play("lost", "v9", at(days=1), 40.0),
    ],
    "stored_media": [("m1", "b"), ("m2", "B"), (None, "All videos"), ("unplayed", "z")],
    "stored_visitors": [("v1", None, "US"), ("", None, "us"), (None, None, None)],
}


def january(day):
    return date(2024, 1, day)


def april(day):
    return date(2024, 4, day)


def files(**loads):
    return [
        (f"load_date=2024-04-0{name[-1]}/a.json", RUN_TIME, json.dumps(events))
        for name, events in loads.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_dataset(tmp_path / name, **tables)
    )


def test_plays_per_visitor(run):
    assert_rows(
        run("plays_per_visitor", **STAR_TABLES), [("v1", 3), ("", 1), ("v9", 1)]
    )


def test_date_bounds_compare_parsed_timestamps(run):
    assert_rows(
        run("date_bounds", **STAR_TABLES),
        [(True, True, at(-60), at(days=1), date(2023, 12, 31), january(2))],
    )


def test_filter_options(run):
    titles = ["All videos", "All videos", "B", "b"]
    countries = ["All countries", "US", "us"]
    options = {"title": titles, "country": countries}
    expected = [
        (name, *option)
        for name, labels in options.items()
        for option in enumerate(labels)
    ]
    assert_rows(run("filter_options", **STAR_TABLES), expected)


def test_top_videos_per_country(run):
    expected = [
        ("US", 1, "b", 2, 1, 10.0),
        ("US", 2, "B", 1, 1, None),
        ("us", 1, "b", 1, 1, 120.0),
    ]
    assert_rows(run("top_videos_per_country", **STAR_TABLES), expected)


def test_selection_kpis(run):
    selections = [
        (1, january(2), None, "All videos", None),
        (2, january(2), january(2), None, "All countries"),
        (3, january(2), january(1), None, None),
        (4, None, None, "b", "US"),
    ]
    expected = [
        (1, 6, 3, 170 / 3, 3, 1, 2),
        (2, 2, 1, 40.0, 1, 0, 1),
        (3, 0, 0, None, 0, 0, 0),
        (4, 2, 1, 10.0, 1, 1, 0),
    ]
    assert_rows(
        run("selection_kpis", saved_selections=selections, **STAR_TABLES), expected
    )


def test_gold_integrity_check(run):
    media_checks = [("media_key", 1, 4), ("unused_media", 1, 4)]
    visitor_checks = [
        ("visitor_key", 1, 3),
        ("unused_visitor", 0, 3),
        ("country_code", 1, 3),
    ]
    play_checks = [
        ("orphan_media", 1, 5),
        ("orphan_visitor", 1, 5),
        ("play_date", 1, 5),
        ("percent_range", 2, 5),
    ]
    assert_rows(
        run("gold_integrity_check", **STAR_TABLES),
        media_checks + visitor_checks + play_checks,
    )


def test_video_retention_curve(run):
    plays = [
        make_play("m1", str(percent), percent=percent)
        for percent in (-1.0, 10.0, 14.9, 120.0, NAN, None)
    ]
    expected = [
        ("m1", depth, *((3, 0.75) if depth <= 10 else (1, 0.25)))
        for depth in range(5, 101, 5)
    ]
    assert_rows(
        run("video_retention_curve", stored_plays=[*plays, make_play(None, "v1")]),
        expected,
    )


def test_rolling_audience(run):
    plays = [
        make_play("m1", "v1"),
        make_play("m1", "v2", at(days=1)),
        make_play("m1", "v2", at(days=8)),
        make_play("m1", None, at(days=9)),
    ]
    inactive_days = [(january(day), 0, 0, 2, 2) for day in range(3, 8)]
    expected = [
        (january(1), 1, 1, 1, 1),
        (january(2), 1, 1, 2, 2),
        *inactive_days,
        (january(8), 0, 0, 1, 2),
        (january(9), 0, 1, 1, 2),
    ]
    assert_rows(run("rolling_audience", stored_plays=plays), expected)


def test_cohort_retention(run):
    plays = [
        make_play("m1", key, at(days=day))
        for key, day in [("v1", 0), ("v2", 6), ("v1", 14), ("v1", 15), ("v3", 7)]
    ]
    expected = [
        (january(1), 0, 2, 2, 1.0),
        (january(1), 2, 1, 2, 0.5),
        (january(8), 0, 1, 1, 1.0),
    ]
    assert_rows(run("cohort_retention", stored_plays=plays), expected)


def test_weekly_video_growth(run):
    plays = [
        make_play("m1", "v1", count=2),
        make_play("m2", None, at(days=7), count=2),
        make_play("m2", "v1", at(days=20), count=3),
    ]
    declining = [
        ("m1", january(1), 2, None, None),
        ("m1", january(8), 0, 2, -1.0),
        ("m1", january(15), 0, 0, None),
    ]
    growing = [("m2", january(8), 2, None, None), ("m2", january(15), 3, 2, 0.5)]
    assert_rows(run("weekly_video_growth", stored_plays=plays), declining + growing)


def test_double_counted_plays(run):
    plays = [
        make_play("m1", key, event_time)
        for key in ("v1", None)
        for event_time in (NEW_YEAR, "2024-01-01T01:00:00+01:00", at(1))
    ]
    assert_rows(
        run("double_counted_plays", stored_plays=plays), [("m1", "v1", at(), 2, 1)]
    )


def test_title_history_and_play_attribution(run):
    events = [
        landed(when=at(), percent="10", load=1, media_name="A"),
        landed(when="pending", percent="20", load=2, media_name="Unknown Title"),
        landed(when="2024-04-03T00:00:00Z", percent="30", load=3, media_name="B"),
        landed(when="2024-04-04T23:59:59Z", percent="50", load=5, media_name="A"),
        landed("m2", percent="60", media_name=None),
    ]
    versions = [
        ("m1", 1, "A", april(1), april(3)),
        ("m1", 2, "B", april(3), april(5)),
        ("m1", 3, "A", april(5), None),
    ]
    assert_rows(run("media_title_history", landing_events=events), versions)
    matched = [
        version + plays
        for version, plays in zip(versions, [(1, 10.0), (2, 40.0), (0, None)])
    ]
    unmatched = [
        (media_id, None, None, None, None, 1, percent)
        for media_id, percent in [("m1", 20.0), ("m2", 60.0)]
    ]
    assert_rows(
        run("plays_by_title_version", landing_events=events), matched + unmatched
    )


def test_late_arrival_report(run):
    event_time = "2024-04-02T12:00:00Z"
    events = [
        landed(visitor=key, when=event_time, load=load)
        for key, load in [("a", 1), ("a", 4), ("b", 4), ("c", 4), (None, 4)]
    ]
    expected = [
        (april(2), april(1), -1, 1, 1, 0.25),
        (april(2), april(4), 2, 3, 4, 1.0),
    ]
    assert_rows(
        run("late_arrival_report", landing_events=[*events, landed(when=None)]),
        expected,
    )


def test_redelivery_conflicts(run):
    consistent = [landed(percent="50"), landed(percent="50.0", load=2)]
    conflicting = [
        landed(visitor=None),
        landed(visitor=None),
        landed(visitor=None, percent="n/a", country="us"),
    ]
    assert_rows(
        run("redelivery_conflicts", landing_events=consistent + conflicting),
        [("m1", None, NEW_YEAR, 3, 2, 1, 1, 2)],
    )


def test_silver_version_diff(run):
    deliveries = [
        ("same", "5", 15),
        ("same", "5.0", 16),
        ("revised", "5", 15),
        ("revised", "", 16),
        ("added", "7", 16),
    ]
    events = [
        landed(visitor=key, percent=percent, load=load)
        for key, percent, load in deliveries
    ]
    expected = [
        ("m1", "revised", NEW_YEAR, "revised", 5.0, None),
        ("m1", "added", NEW_YEAR, "added", None, 7.0),
    ]
    assert_rows(run("silver_version_diff", landing_events=events), expected)


def test_ingest_reconciliation(run):
    response_body = json.dumps(
        [
            {"visitor_key": "v1", "received_at": text(event_time)}
            for event_time in (at(-1), at(), at(1), None)
        ]
    )
    pages = replies(
        ("m1", 1, response_body),
        ("m1", 7, response_body),
        ("m2", 1, response_body),
        ("m3", 1, response_body, 500),
    )
    assert_rows(
        run("ingest_reconciliation", api_pages=pages, landing_events=[landed()]),
        [("m1", 4, 3, 1), ("m2", 4, 4, 0)],
    )


def test_lookback_coverage_matches_ingestion(spark, run):
    late_event = landed(when=None, created_at=text(at(-90)), load=2)
    coverage_df = run("lookback_coverage", landing_events=[landed(), late_event]).where(
        "lookback_hours IN (1, 6)"
    )
    assert_rows(coverage_df, [(1, 2, 1, 0.5), (6, 2, 0, 1.0)])
    events_df = make_df(spark, "landing_events", [late_event])
    watermarks_df = make_df(spark, "ingest_marks", [("m1", at())])
    for hours, _, missed_count, _ in rows_of(coverage_df):
        assert (
            marks.filter_after_watermarks(
                events_df, watermarks_df, "target_media_id", at(60 * hours) - at()
            ).count()
            == 1 - missed_count
        )


def test_load_alerts(run):
    events = [
        landed(visitor=f"v{load}{key}", load=load) for load in (1, 3) for key in "ab"
    ] + [landed(visitor=None, load=3)]
    expected = [
        (april(2), "volume", 0.0, 2.0, True),
        (april(3), "no_visitor", 1 / 3, 0.0, True),
    ]
    assert_rows(run("load_alerts", landing_events=events).where("is_alert"), expected)


def test_landing_schema_drift(run):
    drift_df = run(
        "landing_schema_drift",
        landing_files=files(
            day1=[{"ip": None}, {"ip": "x"}], day2=[], day3=[{"IP": 1}]
        ),
    )
    first_load_rows = [
        (april(1), "ip", 2, 2, 1, "none"),
        (april(1), "IP", 2, 0, 0, "none"),
    ]
    assert_rows(
        drift_df,
        [
            *first_load_rows,
            (april(3), "ip", 1, 0, 0, "dropped"),
            (april(3), "IP", 1, 1, 1, "added"),
        ],
    )


def test_default_missing_columns(run):
    result_df = run(
        "default_missing_columns",
        landing_files=files(
            day1=[{"country": None, "percent_viewed": "7"}, {}], day2=[{}]
        ),
    )
    defaults = ("unknown_media", "Unknown Title", "anonymous_visitor", "127.0.0.1")
    run_time = "2024-05-11T00:00:00Z"
    cases = [(1, None, 7.0), (1, None, None), (2, "US", 100.0)]
    assert_rows(
        result_df,
        [
            (april(day), *defaults, country, run_time, percent)
            for day, country, percent in cases
        ],
    )


def test_attach_media_title(run):
    lookups = [
        (1, "m1", 500, None),
        (2, "m1", 200, '{"name": "Intro"}'),
        (3, "m2", 200, '{"name": "B"}'),
        (4, "m2", 404, ""),
    ]
    result_df = run(
        "attach_media_title",
        landing_events=[landed(), landed(media_name=None), landed("m2")],
        media_replies=lookups,
    )
    expected = [
        ("m1", "Intro", False),
        ("m1", "Intro", True),
        ("m2", "Unknown Title", True),
    ]
    assert_rows(result_df.select("target_media_id", "media_name", "changed"), expected)
