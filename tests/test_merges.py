"""Tests for merging loads into target tables: load order, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_rows, rows_of
from tests.samples import EXTREME_TIMESTAMPS, at, make_df, landed, make_play, text
from watchlake.jobs import merges
from watchlake.sources import change_log, keyed_table, merge_target, tables

LOADS = [
    [
        landed(percent="80", load=1),
        landed(visitor=None, when=None, load=1),
        landed(when=at(days=1), load=1),
    ],
    [
        landed(percent="20", load=2),
        landed(percent="30", load=2),
        landed(visitor=None, when=None, percent="", load=2),
    ],
    [landed(visitor="v2", percent="60", load=3)],
]
EXPECTED_SILVER_ROWS = [
    ("v1", text(at()), 30.0),
    (None, None, None),
    ("v1", text(at(days=1)), 50.0),
    ("v2", text(at()), 60.0),
]


def load(spark, load_index):
    return make_df(spark, "landing_events", LOADS[load_index])


def read_silver_rows(spark, lake):
    return (
        merges.get_silver_table(spark, lake.silver)
        .read()
        .select("visitor_id", "captured_timestamp", "watched_percent")
    )


def lose_first_day(rows, path, partition_by):
    """Simulate a failure between deleting a partition's old files and moving in the new ones."""
    for (bucket,) in (
        rows.where("day = '2024-01-01'").select("bucket").distinct().collect()
    ):
        for file in Path(path, "day=2024-01-01", f"bucket={bucket}").iterdir():
            file.unlink()


def list_parquet_files(path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_merge_is_order_independent_and_idempotent(spark, lake):
    for load_index in (2, 1, 0, 1):
        merges.merge_into_silver(load(spark, load_index), lake.silver)
    assert_rows(read_silver_rows(spark, lake), EXPECTED_SILVER_ROWS)
    assert spark.read.parquet(lake.silver).count() == len(EXPECTED_SILVER_ROWS)


def merge_into_rollup(events, path):
    merges.merge_into_daily_rollup(events, path, f"{path}-summary")


@pytest.mark.parametrize(
    "merge", [merges.merge_into_silver, merges.merge_into_fact, merge_into_rollup]
)
def test_merge_rewrites_files_only_when_existing_events_change(spark, lake, merge):
    history = [
        landed(visitor=f"v{key}", when=ts)
        for key in range(20)
        for ts in (at(), at(days=1), None)
    ]
    merge(make_df(spark, "landing_events", history), lake.silver)
    files_before = list_parquet_files(lake.silver)
    late_and_duplicate_events = [
        landed(visitor="late", load=9),
        landed(visitor="late", when="pending", load=9),
        *history,
    ]
    merge(make_df(spark, "landing_events", late_and_duplicate_events), lake.silver)
    assert files_before < list_parquet_files(lake.silver)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(lake.silver) - files_before)
        ).count()
        <= 2
    )

    merge(make_df(spark, "landing_events", [landed(percent="99", load=9)]), lake.silver)
    [rewritten_bucket] = {
        file.parent for file in files_before - list_parquet_files(lake.silver)
    }
    assert rewritten_bucket.parent.name == "day=2024-01-01"


@pytest.mark.parametrize(
    "stop",
    [
        (merge_target, "write_table"),
        (merge_target, "replace_partitions", lose_first_day),
        (keyed_table, "append_rows"),
    ],
)
def test_failed_merge_recovers_without_data_loss(spark, lake, failing, stop):
    merges.merge_into_silver(load(spark, 0), lake.silver)
    with failing(*stop):
        merges.merge_into_silver(load(spark, 1).union(load(spark, 2)), lake.silver)
    merges.merge_into_silver(load(spark, 1).union(load(spark, 2)), lake.silver)
    assert_rows(read_silver_rows(spark, lake), EXPECTED_SILVER_ROWS)


def test_completed_recovery_is_not_replayed_over_later_merges(spark, lake, failing):
    merges.merge_into_silver(
        make_df(spark, "landing_events", [landed(percent="1"), *LOADS[2]]), lake.silver
    )
    with failing(merge_target, "replace_partitions"):
        merges.merge_into_silver(load(spark, 0), lake.silver)
    for load_index in (0, 1):
        merges.merge_into_silver(load(spark, load_index), lake.silver)
    assert_rows(read_silver_rows(spark, lake), EXPECTED_SILVER_ROWS)


def test_partially_written_initial_load_can_be_retried(spark, lake, failing):
    def write_one_day(rows, path, partition_by):
        tables.append_rows(rows.where("day = '2024-01-01'"), path, partition_by)

    all_events = load(spark, 0).union(load(spark, 1)).union(load(spark, 2))
    with failing(keyed_table, "append_rows", write_one_day):
        merges.merge_into_silver(all_events, lake.silver)
    merges.merge_into_silver(all_events, lake.silver)
    assert_rows(read_silver_rows(spark, lake), EXPECTED_SILVER_ROWS)


def test_merges_handle_extreme_timestamps(spark, lake):
    for day, percent in [(1, "10"), (2, "20")]:
        rows = [
            landed(visitor=key, when=ts, percent=percent, load=day)
            for ts in EXTREME_TIMESTAMPS
            for key in percent
        ]
        events = make_df(spark, "landing_events", rows)
        merges.merge_into_silver(events, lake.silver)
        plays = merges.merge_into_fact(events, lake.gold)
    expected_percents = {"0": 20.0, "1": 10.0, "2": 20.0}
    assert_rows(
        read_silver_rows(spark, lake),
        [
            (key, ts, expected_percents[key])
            for ts in EXTREME_TIMESTAMPS
            for key in expected_percents
        ],
    )
    assert_rows(
        plays.groupBy("outcome").count(), [("updated", 4), ("kept", 4), ("inserted", 4)]
    )


def test_merge_rejects_table_written_by_full_refresh(spark, lake):
    make_df(spark, "stored_visitors", [("v9", None, None)]).write.parquet(lake.gold)
    with pytest.raises(ValueError, match="not laid out for merges"):
        merges.merge_into_visitors(load(spark, 0), lake.gold)
    assert_rows(spark.read.parquet(lake.gold), [("v9", None, None)])


def test_updating_one_visitor_appends_one_row(spark, lake):
    merges.start_visitors(
        make_df(
            spark, "stored_visitors", [(f"v{key}", None, None) for key in range(500)]
        ),
        lake.gold,
    )
    files_before = list_parquet_files(lake.gold)
    outcomes = (
        merges.merge_into_visitors(load(spark, 2), lake.gold).groupBy("outcome").count()
    )
    assert_rows(outcomes, [("kept", 499), ("updated", 1)])
    assert (
        files_before < list_parquet_files(lake.gold)
        and spark.read.parquet(lake.gold).count() == 501
    )


def test_failed_compaction_recovers_without_data_loss(
    spark, lake, failing, monkeypatch
):
    def delete_base_files(rows, path, partition_by):
        for file in Path(path).glob("part=all/*.parquet"):
            file.unlink()

    merges.start_visitors(
        make_df(spark, "stored_visitors", [("v9", None, None)]), lake.gold
    )
    for load_index in (0, 2):
        merges.merge_into_visitors(load(spark, load_index), lake.gold)
    monkeypatch.setattr(change_log, "MIN_COMPACTION_BYTES", 0)
    country_update_df = make_df(spark, "landing_events", [landed(country="DE")])
    with failing(merge_target, "replace_partitions", delete_base_files):
        merges.merge_into_visitors(country_update_df, lake.gold)
    visitors = merges.merge_into_visitors(country_update_df, lake.gold).select(
        "visitor_id", "country"
    )
    assert_rows(visitors, [("v9", None), ("v2", "US"), (None, "US"), ("v1", "DE")])
    assert spark.read.parquet(f"{lake.gold}/part=recent").count() == 1


def test_rollup_is_recomputed_after_failure(spark, lake, failing):
    rollup_path = lake.gold_table("rollup")
    merges.merge_into_daily_rollup(load(spark, 0), lake.silver, rollup_path)
    late_events = load(spark, 1).union(load(spark, 2))
    with failing(merge_target, "replace_partitions", lose_first_day):
        merges.merge_into_daily_rollup(late_events, lake.silver, rollup_path)
    merges.merge_into_daily_rollup(late_events, lake.silver, rollup_path)
    expected = [
        (date(2024, 1, 1), "m1", 2, 2, 45.0),
        (date(2024, 1, 2), "m1", 1, 1, 50.0),
    ]
    assert_rows(merges.read_daily_rollup(spark, rollup_path), expected)


def test_failed_fact_merge_recovers_without_data_loss(spark, lake, failing):
    existing_plays = [
        make_play("m1", "v1", count=3),
        make_play("m1", "v9", percent=float("nan")),
    ]
    merges.initialize_fact_table(
        make_df(spark, "stored_plays", existing_plays), lake.gold
    )
    with failing(merge_target, "replace_partitions", lose_first_day):
        merges.merge_into_fact(load(spark, 1), lake.gold)
    merged_df = merges.merge_into_fact(load(spark, 1), lake.gold).drop("outcome")
    assert_rows(
        merged_df,
        [
            make_play("m1", "v1", percent=30.0, count=3),
            existing_plays[1],
            make_play("m1", None, None, None),
        ],
    )


def test_outcomes_reflect_only_latest_merge(spark, lake):
    merges.merge_into_fact(load(spark, 0), lake.gold)
    outcomes = (
        merges.merge_into_fact(load(spark, 2), lake.gold).groupBy("outcome").count()
    )
    assert_rows(outcomes, [("kept", 3), ("inserted", 1)])


@pytest.mark.parametrize(
    "start, merge, table, stored, expected",
    [
        (
            merges.start_media,
            merges.merge_into_media,
            "stored_media",
            [("m1", "Old", "Web", "pending"), (None, None, "Web", text(at()))],
            [
                ("m1", "New", "Web", None, False),
                (None, None, "Web", at(), False),
                ("m2", "Unknown Title", "On-Site Embedded Channel", at(9), True),
            ],
        ),
        (
            merges.start_visitors,
            merges.merge_into_visitors,
            "stored_visitors",
            [("v1", "192.0.2.1", "US"), ("v9", None, None)],
            [
                ("v1", None, "DE", "updated"),
                ("v9", None, None, "kept"),
                (None, "192.0.2.1", "US", "inserted"),
            ],
        ),
    ],
    ids=["media", "visitors"],
)
def test_dimension_merge_is_idempotent(
    spark, lake, start, merge, table, stored, expected
):
    rows = [
        landed(when=at(5), media_name="New", ip=None, country="DE"),
        landed(when="pending", load=2, media_name="Unknown Title"),
        landed("m2", None, at(9), media_name=None),
    ]
    events = make_df(spark, "landing_events", rows)
    start(make_df(spark, table, stored), lake.gold)
    assert_rows(merge(events, lake.gold), expected)
    assert {row[:-1] for row in rows_of(merge(events, lake.gold))} == {
        row[:-1] for row in expected
    }


def test_only_duplicate_keys_are_compared_and_intermediate_tables_omit_surrogate_keys(
    spark, lake, monkeypatch
):
    table_stats = []
    original_materialize = keyed_table.materialize_measured

    def spy_materialize(rows, label, **metrics):
        table, metric_values = original_materialize(rows, label, **metrics)
        table_stats.append((table.count(), "surrogate_key" in table.columns))
        return table, metric_values

    old_events, new_events = (
        [landed(visitor=f"{prefix}{key}") for key in range(50)]
        for prefix in ("old", "new")
    )
    merges.merge_into_silver(make_df(spark, "landing_events", old_events), lake.silver)
    monkeypatch.setattr(keyed_table, "materialize_measured", spy_materialize)
    updated_event = landed(visitor="old7", percent="99", load=9)
    merges.merge_into_silver(
        make_df(spark, "landing_events", [*new_events, updated_event]), lake.silver
    )
    assert table_stats == [(51, False), (1, False), (1, False)]
    has_valid_surrogate_key = (
        "surrogate_key = md5(concat_ws('||', media_id, visitor_id, captured_timestamp))"
    )
    silver_df = (
        merges.get_silver_table(spark, lake.silver)
        .read()
        .where(has_valid_surrogate_key)
    )
    assert_rows(silver_df.groupBy("watched_percent").count(), [(50.0, 99), (99.0, 1)])


def test_merge_result_is_unchanged_when_duplicates_exceed_broadcast_threshold(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FEW_REPEATS", 0)
    merges.merge_into_silver(load(spark, 0), lake.silver)
    merges.merge_into_silver(load(spark, 1).union(load(spark, 2)), lake.silver)
    assert_rows(read_silver_rows(spark, lake), EXPECTED_SILVER_ROWS)
