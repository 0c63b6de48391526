"""Tests for the CLI commands, run in the shared test SparkSession."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_rows
from tests.samples import (
    at,
    event,
    make_df,
    make_page_body,
    replies,
    write_dataset,
    write_files,
)
from watchlake import cli
from watchlake.sources import state
from watchlake.streaming import live

TV_EVENT_FIELDS = {
    "embed_url": "https://shop.example/tour",
    "device": {"platform": "tv"},
}
LANDING_FILES = {
    "load_date=2024-04-01/a.json": [
        event(),
        event(),
        event("m2", when=at(5), **TV_EVENT_FIELDS),
    ]
}


@pytest.mark.parametrize(
    "mode", [["--marks"], ["--marks", "--incremental"]], ids=["rebuilt", "updated"]
)
def test_daily_dashboard_and_export_run_end_to_end(spark, lake, tmp_path, mode):
    poll_dir = write_dataset(
        tmp_path / "poll",
        tracked_media=[("m1",), ("m2",)],
        media_replies=[(1, "m1", 200, '{"name": "Intro"}')],
        api_pages=replies(("m1", 1, make_page_body(3)), ("m2", 1, make_page_body(2))),
    )
    cli.main(
        [
            "daily",
            "--lake",
            lake.root,
            "--replies",
            poll_dir,
            *mode,
            "--run-time",
            "2024-05-01T03:00Z",
        ],
        spark,
    )
    cli.main(["dashboard", "--lake", lake.root, "--title", "Intro"], spark)
    cli.main(
        ["export", "--lake", lake.root, "--title", "Intro", str(tmp_path / "csv")],
        spark,
    )

    totals_df = spark.read.parquet(lake.gold_table("dashboard_panels")).where(
        "panel = 'total'"
    )
    assert_rows(totals_df, [("total", "all", 3, 1, 12.5, 1)])
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 3
    assert Path(lake.ingest_marks).exists()


def test_ingest_sets_checkpoint_to_recorded_poll_start_time(spark, lake, tmp_path):
    poll_dir = write_dataset(
        tmp_path / "poll",
        tracked_media=[("m1",)],
        api_pages=replies(("m1", 1, make_page_body(1))),
    )
    cli.main(["ingest", "--lake", lake.root, "--replies", poll_dir], spark)
    assert state.read_checkpoint(spark, lake) == "2024-05-01T03:00:00Z"


@pytest.mark.parametrize("build", ["refresh", "update"])
def test_reports_read_from_medallion_layers(spark, lake, build):
    write_files(lake.landing, LANDING_FILES)
    cli.main([build, "--lake", lake.root], spark)
    expected = {
        "viewing_sessions": [("v1", at(), at(5), 2, 2, 50.0)],
        "channel_performance": [
            ("shop.example", "tv", 1, 1, 50.0, 1),
            (None, None, 1, 1, 50.0, 1),
        ],
        "load_quality_report": [(date(2024, 4, 1), 3, 2, 0, 0, 0, 0)],
        "kpi_cube": [
            (title, country, 2, 1, 50.0, 2)
            for title in ("Intro", None)
            for country in ("US", None)
        ],
    }
    cli.main(
        [
            "report",
            *expected,
            "dashboard_refresh",
            "landing_schema_drift",
            "--lake",
            lake.root,
        ],
        spark,
    )
    for name, rows in expected.items():
        assert_rows(spark.read.parquet(lake.report(name)), rows)


def test_all_reports_run_after_incremental_update(spark, lake):
    later_events = [event(f"m{i}", f"v{i % 3}", at(days=3 * i), i) for i in range(30)]
    write_files(
        lake.landing, {**LANDING_FILES, "load_date=2024-04-16/a.json": later_events}
    )
    write_dataset(Path(lake.root), saved_selections=[(1, None, None, "Intro", None)])
    cli.main(["update", "--lake", lake.root], spark)

    def run_and_count_rows(name):
        date_args = ["--cut", "2024-03-01", "--last-load", "2024-04-15"]
        cli.main(["report", name, "--lake", lake.root, *date_args], spark.newSession())
        return spark.read.parquet(lake.report(name)).count()

    names = list(cli.discover_queries(cli.REPORT_MODULES))
    with ThreadPoolExecutor(5) as pool:
        empty_reports = {
            name
            for name, count in zip(names, pool.map(run_and_count_rows, names))
            if count == 0
        }
    assert empty_reports == {
        "burst_traffic",
        "double_counted_plays",
        "ingest_reconciliation",
        "redelivery_conflicts",
    }


def test_report_rejects_filter_that_would_be_ignored(spark, lake):
    with pytest.raises(SystemExit, match="dashboard's panels"):
        cli.main(
            [
                "report",
                "headline_kpis",
                "cohort_retention",
                "--lake",
                lake.root,
                "--country",
                "US",
            ],
            spark,
        )


@pytest.mark.parametrize("table", live.TABLES)
def test_stream_processes_landing_zone_files(spark, lake, table):
    write_files(lake.landing, LANDING_FILES)
    make_df(spark, "stored_media", [("m1", "Intro"), ("m2", "Intro")]).write.parquet(
        lake.gold_table("dim_media")
    )
    cli.main(["stream", table, "--lake", lake.root], spark)
    if table in ("bronze", "silver"):
        assert (
            spark.read.parquet(getattr(lake, table)).count()
            == {"bronze": 3, "silver": 2}[table]
        )
    else:
        assert_rows(spark.read.parquet(lake.gold_table(table)).select("plays"), [(2,)])


def test_named_query_writes_output(spark, small_data_dir, tmp_path):
    cli.main(
        [
            "query",
            "loyalty_split",
            "--data",
            small_data_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "returning_viewers",
        "one_time_viewers",
    ]


def test_poll_requires_api_token(spark, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_ENV_VAR):
        cli.main(
            [
                "poll",
                "--tracked",
                "a",
                "--replies",
                "b",
                "--events-url",
                "c",
                "--media-url",
                "d",
            ],
            spark,
        )
