"""Command-line interface: `python -m watchlake <command>` or `spark-submit watchlake/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.times import as_utc, date_range
from watchlake.jobs import daily, increments, ingest, medallion, publish, releases
from watchlake.lake import Lake
from watchlake.operators.star import Selection
from watchlake.plans import (
    audience,
    audits,
    dashboard,
    estimates,
    ingestion,
    maintenance,
    predictions,
    refinement,
    streams,
)
from watchlake.scratch import working_tables
from watchlake.session import build_session
from watchlake.sources import polling
from watchlake.sources.api_client import ApiClient
from watchlake.sources.tables import write_table
from watchlake.streaming import live

TOKEN_ENV_VAR = "WATCHLAKE_API_TOKEN"

REPORT_MODULES = (audits, dashboard, audience, estimates, predictions)
QUERY_MODULES = (ingestion, refinement, maintenance, streams, *REPORT_MODULES)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a session with the recommended settings if `spark` is not provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchlake").setLevel(logging.INFO)
    with working_tables():
        options.run(spark or build_session(f"watchlake {options.command}"), options)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the given `plans` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _poll(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the tracked videos' metadata and events from the API, and record the responses."""
    client = _create_client(options)
    tracked_df = _read_tracked_media(spark, options)
    poll = polling.poll_api(
        tracked_df,
        client,
        options.replies,
        options.connections,
        read_ahead=options.read_ahead,
    )
    polling.summarize_poll(poll).groupBy("endpoint").sum().show()


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll the API, write new events to the landing zone and save the checkpoint in one run."""
    client = _create_client(options)
    ingest.poll_and_ingest(
        _read_tracked_media(spark, options),
        client,
        _build_lake(options),
        options.run_time,
        options.connections,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write new events from a recorded poll to the landing zone."""
    job = ingest.ingest_since_marks if options.marks else ingest.ingest_since_checkpoint
    job(
        polling.read_poll(spark, options.replies),
        _build_lake(options),
        _resolve_run_time(spark, options),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the whole landing zone."""
    lake = _build_lake(options)
    run_time = _resolve_run_time(spark, options)
    medallion.refresh_all(
        spark,
        lake,
        run_time,
        options.mask_addresses,
        options.database,
        options.allow_empty,
    )


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all layers, reading legacy-schema events by their old field names."""
    lake = _build_lake(options)
    run_time = _resolve_run_time(spark, options)
    medallion.recover_legacy_plays(
        spark, lake, run_time, options.mask_addresses, options.database
    ).show()


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge only new and changed loads into bronze, silver and gold."""
    increments.update_tiers(
        spark,
        _build_lake(options),
        _resolve_run_time(spark, options),
        options.mask_addresses,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill bronze for a range of load dates."""
    load_dates = date_range(options.first, options.last)
    medallion.backfill_bronze(
        spark, _build_lake(options), load_dates, _resolve_run_time(spark, options)
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a recorded poll, update all layers, register gold and show the trend for the last two weeks."""
    run_time = _resolve_run_time(spark, options)
    run_date = as_utc(run_time).date()
    trend_df = daily.run_day(
        polling.read_poll(spark, options.replies),
        _build_lake(options),
        options.database,
        run_time,
        use_marks=options.marks,
        incremental=options.incremental,
        mask_addresses=options.mask_addresses,
        reported=Selection(run_date - timedelta(weeks=2), run_date),
    )
    trend_df.show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream files arriving in the landing zone into one table."""
    trigger = {"processingTime": options.every} if options.every else None
    live.start_from_landing(
        spark, _build_lake(options), options.table, trigger
    ).awaitTermination()


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the gold tables in the catalog and describe them."""
    releases.register_gold(spark, _build_lake(options), options.database)
    publish.describe_gold(spark, options.database).show(truncate=False)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute all dashboard panels and write them to the gold table dashboard_panels."""
    releases.register_gold(spark, _build_lake(options), options.database)
    panels_df = publish.dashboard_panels(
        spark, options.database, _build_selection(options)
    )
    medallion.write_gold_table(
        panels_df, _build_lake(options), "dashboard_panels"
    ).where("panel = 'total'").show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the filtered engagement records as CSV."""
    publish.export_records(
        publish.read_star(spark, _build_lake(options)).where(_build_selection(options)),
        options.output,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run audits, audience reports or models and write each result to reports/<name> in the lake."""
    lake = _build_lake(options)
    reports = discover_queries(REPORT_MODULES)
    report_kwargs = {
        "selection": _build_selection(options),
        "cut": options.cut,
        "last_load": options.last_load,
    }
    params_by_report = {
        name: inspect.signature(reports[name]).parameters for name in options.reports
    }
    if report_kwargs["selection"] != Selection() and not all(
        "selection" in params for params in params_by_report.values()
    ):
        raise SystemExit(
            "a date range, title or country can only be chosen for the dashboard's panels"
        )
    for name, params in params_by_report.items():
        result_df = reports[name](
            spark,
            lake,
            **{key: value for key, value in report_kwargs.items() if key in params},
        )
        write_table(result_df, lake.report(name), table_format=lake.table_format).show(
            truncate=40
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a dataset directory."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _create_client(options: argparse.Namespace) -> ApiClient:
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"set {TOKEN_ENV_VAR} to the API's bearer token")
    token = os.environ[TOKEN_ENV_VAR]
    return ApiClient(
        options.events_url,
        options.media_url,
        token,
        options.api_version,
        options.version_header,
    )


def _read_tracked_media(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        spark.read.text(options.tracked)
        .selectExpr("trim(value) AS media_id")
        .where("media_id <> ''")
    )


def _resolve_run_time(spark: SparkSession, options: argparse.Namespace) -> datetime:
    """Return `--run-time`, defaulting to the recorded poll's start time, or to now if there is no recorded poll.

    A checkpoint later than the start of its poll would permanently skip the events in between.
    """
    if options.run_time:
        return options.run_time
    return (
        polling.read_poll_start_time(spark, options.replies)
        if "replies" in options
        else datetime.now(timezone.utc)
    )


def _build_lake(options: argparse.Namespace) -> Lake:
    return Lake(options.lake.rstrip("/"), options.table_format)


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(options.start, options.end, options.title, options.country)


def _build_parser() -> argparse.ArgumentParser:
    lake_options = ["--lake", "--table-format"]
    filter_options = ["--start", "--end", "--title", "--country"]
    api_options = [
        "--events-url",
        "--media-url",
        "--api-version",
        "--version-header",
        "--connections",
    ]
    build_options = [*lake_options, "--run-time", "--mask-addresses"]
    commands = {
        "poll": (_poll, ["--tracked", "--replies", *api_options, "--read-ahead"]),
        "fetch": (_fetch, [*lake_options, "--tracked", *api_options, "--run-time"]),
        "ingest": (_ingest, [*lake_options, "--replies", "--run-time", "--marks"]),
        "refresh": (_refresh, [*build_options, "--database", "--allow-empty"]),
        "recover": (_recover, [*build_options, "--database"]),
        "update": (_update, build_options),
        "backfill": (_backfill, [*lake_options, "--first", "--last", "--run-time"]),
        "daily": (
            _daily,
            [*build_options, "--replies", "--database", "--marks", "--incremental"],
        ),
        "stream": (_stream, ["table", *lake_options, "--every"]),
        "register": (_register, [*lake_options, "--database"]),
        "dashboard": (_dashboard, [*lake_options, "--database", *filter_options]),
        "export": (_export, [*lake_options, *filter_options, "output"]),
        "report": (
            _report,
            ["reports", *lake_options, *filter_options, "--cut", "--last-load"],
        ),
        "query": (_query, ["name", "--data", "--output"]),
    }
    option_specs = _get_option_specs()
    parser = argparse.ArgumentParser(
        prog="watchlake", description="Video-engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **option_specs[option])
    return parser


def _get_option_specs() -> dict[str, dict]:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    name_spec = {"metavar": "name", "help": "one of: %(choices)s"}
    now = datetime.now(timezone.utc)
    return {
        "--lake": {"required": True, "help": "storage location of all tiers"},
        "--table-format": {
            "default": "parquet",
            "help": "format of bronze, silver and gold",
        },
        "--replies": {"required": True, "help": "folder of a poll's recorded replies"},
        "--run-time": {
            "type": datetime.fromisoformat,
            "help": "default: when the recorded poll began, or else now",
        },
        "--marks": {
            "action": "store_true",
            "help": "keep one high-water mark per video, not one checkpoint",
        },
        "--incremental": {
            "action": "store_true",
            "help": "update the tiers from new loads instead of rebuilding them",
        },
        "--mask-addresses": {
            "action": "store_true",
            "help": "keep full addresses out of gold",
        },
        "--database": {
            "default": "video_analytics",
            "help": "catalog database of the gold tables",
        },
        "--allow-empty": {
            "action": "store_true",
            "help": "replace the tables even if no event has landed",
        },
        "--read-ahead": {
            "action": "store_true",
            "help": "fetch a busy video's pages in parallel",
        },
        "--first": {**date_spec, "required": True, "help": "first load day"},
        "--last": {**date_spec, "required": True, "help": "last load day"},
        "--start": {**date_spec, "help": "first UTC day; the range needs both ends"},
        "--end": {**date_spec, "help": "last UTC day"},
        "--title": {"help": "exact video title"},
        "--country": {"help": "exact visitor country"},
        "--cut": {
            **date_spec,
            "default": now.date(),
            "help": "models learn from earlier days; default: today",
        },
        "--last-load": {
            **date_spec,
            "default": now.date() - timedelta(days=1),
            "help": "of silver's old version",
        },
        "--tracked": {"required": True, "help": "text file with one video id per line"},
        "--events-url": {"required": True, "help": "the paged events endpoint"},
        "--media-url": {
            "required": True,
            "help": "the metadata endpoint, with a {media_id} placeholder",
        },
        "--api-version": {"default": ApiClient.version},
        "--version-header": {"default": ApiClient.version_header},
        "--connections": {
            "type": int,
            "default": polling.CONNECTIONS,
            "help": "requests open at a time",
        },
        "table": {"choices": live.TABLES},
        "--every": {
            "help": "keep running with a batch at this interval, such as '5 minutes', instead of stopping"
        },
        "reports": {
            "choices": sorted(discover_queries(REPORT_MODULES)),
            "nargs": "+",
            **name_spec,
        },
        "name": {"choices": sorted(discover_queries()), **name_spec},
        "--data": {"required": True, "help": "dataset folder"},
        "--output": {
            "help": "new Parquet folder for the result; without it, the first rows are shown"
        },
        "output": {"help": "new folder for the CSV files"},
    }
