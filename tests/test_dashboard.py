"""Dashboard tests against hand-computed results for ten events covering nulls, duplicates and time zones."""

from datetime import date

import pytest

from tests.comparison import assert_rows, rows_of
from tests.samples import RUN_TIME, at, make_df, landed, make_play, star
from watchlake.jobs import medallion
from watchlake.lake import Lake
from watchlake.operators import metrics, panels
from watchlake.operators.star import Selection, StarSchema
from watchlake.sources import landing

# media, title, visitor, country, timestamp, percent viewed, load day
EVENTS = [
    ("m1", "Intro", "v1", "US", "2024-01-01T10:00:00Z", "80", 4),
    ("m1", "Intro", "v1", "US", "2024-01-01T10:00:00Z", "50", 5),
    ("m2", "Demo", "v1", "CA", "2024-01-02T23:59:59Z", "100", 4),
    ("m1", "Intro", "v2", "DE", "2024-01-01T23:30:00-05:00", "0", 4),
    ("m3", "Demo", "v3", None, "2024-01-03T00:00:00Z", "5", 4),
    ("m2", "Demo", None, "FR", "2024-01-02T08:00:00Z", "25", 4),
    ("m2", "Demo", None, "FR", "2024-01-02T08:00:00Z", "30", 4),
    ("m2", "Demo", "v4", "DE", "not-a-time", "n/a", 4),
    ("m4", None, "v5", "US", "2024-01-03T12:00:00.500Z", "NaN", 4),
    ("m1", "Intro 2", "v2", "DE", "2024-01-03T09:00:00Z", "97", 4),
]
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    rows = [
        landed(
            media,
            visitor,
            timestamp,
            percent,
            load_day,
            media_name=title,
            country=country,
        )
        for media, title, visitor, country, timestamp, percent, load_day in EVENTS
    ]
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    landing.append_events(make_df(spark, "landing_events", rows), lake.landing)
    return medallion.refresh_all(spark, lake, RUN_TIME)


def test_dimensions_keep_first_media_title_and_latest_visitor_country(gold):
    assert dict(rows_of(gold.media.select("media_id", "title"))) == dict(
        m1="Intro", m2="Demo", m3="Demo", m4=None
    )
    countries = {"v1": "CA", "v2": "DE", "v3": None, "v4": "DE", "v5": "US", None: "FR"}
    assert dict(rows_of(gold.visitors.select("visitor_id", "country"))) == countries


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), (8, 5, 47.0, 4)),
        (Selection(SECOND, None, "All videos", "All countries"), (8, 5, 47.0, 4)),
        (Selection(FIRST, THIRD), (7, 4, 47.0, 4)),
        (Selection(SECOND, SECOND), (3, 2, 130 / 3, 2)),
        (Selection(THIRD, FIRST), (0, 0, None, 0)),
        (Selection(title="Demo"), (4, 3, 45.0, 2)),
        (Selection(title="demo"), (0, 0, None, 0)),
        (Selection(country="US"), (1, 1, None, 1)),
    ],
)
def test_headline_kpis_respect_dashboard_filter(gold, selection, expected):
    assert_rows(metrics.headline_kpis(gold.where(selection).plays()), [expected])


def test_panel_metrics(gold):
    assert rows_of(metrics.daily_trend(gold.fact)) == [
        (FIRST, 1, 1),
        (SECOND, 3, 2),
        (THIRD, 3, 3),
    ]
    performance_df = metrics.video_performance(gold.plays(media=True))
    assert rows_of(performance_df) == [
        ("Demo", 4, 3, 45.0, 1),
        ("Intro", 3, 2, 49.0, 2),
    ]
    assert_rows(
        metrics.count_visitors_by_country(gold.fact, gold.visitors),
        [("DE", 2), ("CA", 1), ("US", 1), ("FR", 0)],
    )
    assert rows_of(metrics.get_top_countries(gold.fact, gold.visitors, count=2)) == [
        ("DE", 2, 1),
        ("CA", 1, 2),
    ]
    assert_rows(metrics.loyalty_split(gold.fact), [(2, 3)])
    assert_rows(
        metrics.compute_watch_histogram(gold.fact).select("bin", "events"),
        [(1, 1), (2, 1), (7, 1), (11, 1), (20, 2)],
    )


def test_default_view_includes_undated_plays_only_when_all_are_undated(spark, gold):
    assert panels.opening_plays(gold).count() == 7
    undated = star(spark, [make_play("m1", "v1", "pending", 100.0)])
    labels_df = panels.compute_all_panels(
        panels.opening_plays(undated), undated.media, undated.visitors
    ).select("panel", "label")
    assert_rows(labels_df, [("total", "all"), ("depth", "95"), ("loyalty", "one_time")])


def test_conflicting_dimension_columns_are_suffixed(gold):
    media_df = gold.media.withColumnRenamed("channel", "play_rate")
    star_schema = StarSchema(
        gold.fact, media_df, gold.visitors.withColumnRenamed("ip_address", "title")
    )
    assert {"play_rate", "play_rate_media", "title", "title_visitor"} <= set(
        star_schema.records().columns
    )


def test_large_input_subtotals_bound_partition_size_without_changing_results(
    spark, monkeypatch
):
    plays = [
        make_play(f"m{i % 50}", "kiosk" if i % 2 else f"v{i % 70}", at(days=i % 5))
        for i in range(400)
    ]
    gold = star(
        spark,
        [*plays, make_play(None, None)],
        {"m1": "Intro", "m2": "Demo"},
        {"kiosk": "US", "v2": "DE"},
    )
    filters_df = make_df(
        spark,
        "saved_selections",
        [(1, None, None, None, None), (2, None, None, "Intro", "US")],
    )

    def build_reports():
        joined_df = gold.plays(media=True, visitors=True)
        return (
            panels.compute_star_panels(gold),
            panels.kpi_cube(joined_df),
            panels.selection_kpis(joined_df, filters_df),
        )

    def subtotals_spy(df, *grouping_sets):
        partition_sizes_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        max_partition_sizes.append(
            max(count for _, count in rows_of(partition_sizes_df))
        )
        return original_subtotals(df, *grouping_sets)

    expected = list(map(rows_of, build_reports()))
    max_partition_sizes = []
    original_subtotals = panels._subtotals
    monkeypatch.setattr(panels, "PLAYS_PER_TASK", 20)
    monkeypatch.setattr(panels, "_subtotals", subtotals_spy)
    for report_df, rows in zip(build_reports(), expected):
        assert_rows(report_df, rows)
    # Each play contributes one row for the panels, up to four for the cube, and one per saved filter.
    assert all(
        size <= 30 * fanout
        for size, fanout in zip(max_partition_sizes, (1, 4, 2), strict=True)
    )
