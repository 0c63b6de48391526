"""Test cluster scalability: scan pruning, skew handling and shared scratch storage."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tests.comparison import assert_rows, get_executed_plan
from tests.samples import make_play, star
from watchlake import scratch
from watchlake.jobs import publish
from watchlake.operators import ranking, sessions
from watchlake.operators.frames import deduplicate_by_max, lookup_join, split_by_range
from watchlake.operators.star import Selection
from watchlake.plans import dashboard
from watchlake.plans.dataset import generate_database_name
from watchlake.session import (
    HASH_JOIN_SETTINGS,
    default_settings,
    session_with_defaults,
)


def make_skewed_df(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, string(id % 999)) AS key", "id"
    )


@pytest.mark.parametrize(
    "hash_limit, join", [("0", "SortMergeJoin"), ("64m", "ShuffledHashJoin")]
)
def test_lookup_join_handles_skew_when_joining_own_aggregate(
    spark, as_if_large, hash_limit, join
):
    session = session_with_defaults(spark, {})
    session.conf.set(*HASH_JOIN_SETTINGS, hash_limit)
    df = make_skewed_df(session)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.sum(F.hash("id", "count")), count("count")
    )
    assert f"{join}(skew=true)" in get_executed_plan(joined_df)
    assert joined_df.first()[1] == 30_000


def test_dedup_and_top_n_reduce_rows_before_shuffle(spark):
    df = make_skewed_df(spark)
    assert re.search(
        r"(?s)Exchange.*partial_max",
        get_executed_plan(deduplicate_by_max(df, ["key"], ["id"])),
    )
    top_n_df = ranking.get_top_n_per_group(df, "key", ["id"], 3)
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial", get_executed_plan(top_n_df)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(2_000).selectExpr("id", "id % 2 AS side")
    numbered_df = ranking.with_row_number(df, [desc("id")], "number", within=["side"])
    assert_rows(
        numbered_df, [(value, value % 2, 1_000 - value // 2) for value in range(2_000)]
    )
    assert len(numbered_df.inputFiles()) > 2


def test_single_visitor_subsecond_burst_is_spread_across_range_partitions(
    spark, as_if_large
):
    bot_plays_df = spark.range(30_000).selectExpr(
        "'bot' visitor_id", "string(id % 2) media_id", "timestamp_micros(id) date"
    )
    transitions_df = sessions.count_video_transitions(bot_plays_df)
    bursts_df = sessions.detect_burst_visitors(bot_plays_df)
    assert_rows(transitions_df, [("0", "1", 15_000), ("1", "0", 14_999)])
    assert_rows(
        bursts_df.selectExpr("peak_plays", "unix_micros(peak_at)"), [(30_000, 29_999)]
    )
    for result_df in (transitions_df, bursts_df):
        row_counts = [
            spark.read.parquet(file).count()
            for file in result_df.inputFiles()
            if "/ranges-" in file
        ]
        assert max(row_counts) < sum(row_counts) / 4


def test_daily_trend_scans_three_columns_and_parses_timestamps_once(
    spark, small_data_dir
):
    plan = get_executed_plan(
        dashboard.daily_trend(
            spark, small_data_dir, Selection(date(2024, 2, 1), date(2024, 2, 9))
        )
    )
    assert "ReadSchema: struct<visitor_id:string,date:string,play_count:bigint>" in plan
    assert plan.count("try_cast") == 1 and "Join" not in plan


def test_dashboard_filter_is_pushed_down_to_gold_scans(spark, lake):
    publish.publish_gold(
        star(spark, [make_play("m1", "v1")], {"m1": "Intro"}, {"v1": "US"}),
        lake,
        generate_database_name(),
    )
    dashboard_filter = Selection(date(2024, 1, 1), date(2024, 1, 1), "Intro", "US")
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            publish.read_star(spark, lake).where(dashboard_filter).records()
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 2024-01-01[^]]*day#\d+ <= 2024-01-01",
        plan,
    )
    for pushed_filter in ("EqualTo(title,Intro)", "EqualTo(country,US)"):
        assert pushed_filter in plan


def test_split_by_range_assigns_each_row_to_exactly_one_batch(spark):
    df = spark.range(10).selectExpr("nullif(id, 4) AS number")
    batches = [
        {row.number for row in batch_df.collect()}
        for batch_df in split_by_range(df, "number", 3)
    ]
    assert batches == [{None, 0, 1, 2, 3}, {5, 6}, {7, 8, 9}]


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    with scratch.working_tables():
        outer_df = scratch.materialize(spark.range(1), "outer")
        with scratch.working_tables():
            inner_df = scratch.materialize(outer_df, "inner")
        assert exists(outer_df) and not exists(inner_df)
    assert not exists(outer_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_scratch_dir_never_falls_back_to_local_disk(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_session)


def test_user_settings_override_defaults_and_are_preserved(spark):
    user_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {user_key: "1m"}):
        new_session = session_with_defaults(spark, {user_key: "2m", unset_key: "3m"})
        assert (
            new_session.conf.get(user_key),
            new_session.conf.get(unset_key),
            spark.conf.get(unset_key, None),
        ) == ("1m", "3m", None)
        with default_settings(spark, {user_key: "2m"}):
            assert spark.conf.get(user_key) == "1m"
    assert spark.conf.get(user_key, None) is None
