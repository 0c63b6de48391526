"""Test catalog registration and CSV exports."""

import csv
import os
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows, get_executed_plan
from tests.samples import RUN_TIME, at, event, make_df, make_play, star, write_files
from watchlake.jobs import medallion, publish, releases
from watchlake.lake import Lake
from watchlake.operators.star import Selection
from watchlake.plans.dataset import generate_database_name
from watchlake.sources import catalog, csv_files, tables


def test_reregistering_preserves_data_and_exposes_new_data(spark, lake):
    database = generate_database_name()
    publish.publish_gold(star(spark, [make_play("m1", "v1")]), lake, database)
    releases.register_gold(spark, lake, database)
    assert_rows(
        spark.sql(f"SELECT date FROM {database}.fact_media_engagement"), [(at(),)]
    )
    publish.publish_gold(
        star(spark, [make_play("m1", "v1", "pending")]), lake, database
    )
    assert_rows(
        spark.sql(f"SELECT date FROM {database}.fact_media_engagement"), [(None,)]
    )


def refresh(spark, lake, database, media_id):
    write_files(lake.landing, {"a.json": [event(media_id)]})
    return medallion.refresh_all(spark, lake, RUN_TIME, database=database)


def read_published_titles(spark, database):
    return (
        publish.registered_star(spark, database).records().select("media_id", "title")
    )


def test_gold_stays_readable_across_failed_and_successful_refreshes(
    spark, lake, failing
):
    database = generate_database_name()
    refresh(spark, lake, database, "first")
    with failing(releases, "write_table", tables.write_table):
        refresh(spark, lake, database, "never shown")
    assert_rows(read_published_titles(spark, database), [("first", "Intro")])
    assert_rows(publish.read_star(spark, lake).fact.select("media_id"), [("first",)])

    with failing(
        releases.Release,
        "publish",
        lambda release: Path(lake.gold, "_published", "1").touch(),
    ):
        refresh(spark, lake, database, "second")
    with failing(releases, "write_table", tables.write_table):
        refresh(spark, lake, database, "never shown")
    pre_refresh_df = read_published_titles(spark, database)
    refresh(spark, lake, database, "third")
    assert_rows(pre_refresh_df, [("second", "Intro")])
    assert_rows(read_published_titles(spark, database), [("third", "Intro")])


def test_date_range_prunes_rebuilt_fact_partitions_in_default_session(spark, lake):
    default_session = spark.newSession()
    database = generate_database_name()
    default_session.conf.unset("spark.sql.parquet.outputTimestampType")
    refresh(default_session, lake, database, "m1")
    for gold in (
        publish.read_star(default_session, lake),
        publish.registered_star(default_session, database),
    ):
        plan = get_executed_plan(
            gold.where(Selection(date(2024, 1, 1), date(2024, 1, 1))).plays()
        )
        assert re.search(r"PartitionFilters: \[[^]]*day#\d+ >= 2024-01-01", plan)
    [file] = Path(
        releases.resolve_table_path(default_session, lake, "fact_media_engagement")
    ).rglob("*.parquet")
    assert pyarrow.parquet.ParquetFile(file).schema.column(2).physical_type == "INT64"


def test_registers_lake_at_relative_path_with_special_characters(spark, tmp_path):
    database = generate_database_name()
    publish.publish_gold(
        star(spark, [make_play("m1", "v1")]),
        Lake(os.path.relpath(tmp_path / "Ann's lake")),
        database,
    )
    assert publish.registered_star(spark, database).fact.count() == 1


def test_missing_lake_path_raises_instead_of_returning_empty_tables(spark, lake):
    with pytest.raises(AnalysisException):
        releases.register_gold(spark, lake, generate_database_name())
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish.read_star(spark, lake)


def test_managed_table_is_never_dropped(spark, lake):
    database = generate_database_name()
    catalog.create_database(spark, database, lake.root)
    spark.range(3).write.saveAsTable(f"{database}.dim_media")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, database, "dim_media", lake.gold)
    assert spark.table(f"{database}.dim_media").count() == 3


def test_export_writes_standard_csv(spark, tmp_path):
    plays = [make_play("m1", "", "2024-01-01T01:00:00.000001+01:00", float("nan"))]
    publish.export_records(
        star(spark, plays, {"m1": ' say "hi", \\o/ '}), str(tmp_path / "out")
    )
    lines = {
        line
        for part_file in (tmp_path / "out").glob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert lines == {
        "media_id,visitor_id,date,play_count,play_rate,total_watch_time,watched_percent,"
        "title,channel,created_at,ip_address,country",
        'm1,,2024-01-01T00:00:00.000001Z,1,1.0,45,," say ""hi"", \\o/ ",Web,,,',
    }


_TEXT_STRATEGY = st.none() | st.text(
    alphabet=' ",\\\r\n\t#a\u00e9\u2028\U0001f600', max_size=6
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(_TEXT_STRATEGY, st.just(1), _TEXT_STRATEGY), min_size=20))
@example(
    [
        ("a\rb", 1, "\r"),
        ("a\r\nb", 1, "\n"),
        ('"', 1, '""'),
        ("#", 1, "\\"),
        ("x" * 50_000, 1, " "),
    ]
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("export") / "out")
    schema = "first string, number int, last string"
    csv_files.write_csv(make_df(spark, schema, rows).coalesce(1), output_dir)
    assert_rows(
        csv_files.read_csv(spark, output_dir, schema),
        [(a or None, n, b or None) for a, n, b in rows],
    )
    with next(Path(output_dir).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as part_file:
        assert list(csv.reader(part_file))[1:] == [
            [a or "", "1", b or ""] for a, _, b in rows
        ]
