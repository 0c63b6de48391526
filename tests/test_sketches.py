"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import bisect
from collections import Counter

import pytest

from tests.comparison import assert_rows, rows_of, fetch_sql_rows
from tests.samples import make_df, make_play
from watchlake.operators import sketches
from watchlake.plans import estimates
from watchlake.plans.sql_fragments import ENRICHED_PLAYS


def assert_reach_within_tolerance(estimated_df, exact_rows):
    """Assert that keys and play counts match, 95% of estimates are within 5% or 2, and all are within 15% or 5."""
    exact_reach = {row[:-1]: row[-1] for row in exact_rows}
    errors = [
        (abs(row[-1] - exact_reach[row[:-1]]), exact_reach[row[:-1]])
        for row in rows_of(estimated_df)
    ]
    assert len(errors) == len(exact_reach)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(0.15 * count, 5) for error, count in errors)


def assert_heavy_hitters(heavy_hitters_df, exact_counts: Counter):
    total = exact_counts.total()
    rows = rows_of(heavy_hitters_df)
    assert {ip for ip, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for ip, estimate, reported_total in rows:
        assert (
            exact_counts[ip] >= 0.001 * total
            and abs(estimate - exact_counts[ip]) <= 0.001 * total
            and reported_total == total
        )


def test_video_reach(spark, data_dir):
    exact_sql = """SELECT media_id, sum(play_count), count(DISTINCT visitor_id)
               FROM stored_plays WHERE media_id IS NOT NULL GROUP BY ROLLUP (media_id)"""
    assert_reach_within_tolerance(
        estimates.approx_video_reach(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_reach_of_large_audiences(spark):
    plays_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS media_id",
        "string(id % 200001) AS visitor_id",
        "1L AS play_count",
    )
    exact_rows = [
        ("0", 300_000, 200_001),
        ("1", 300_000, 200_001),
        (None, 600_000, 200_001),
    ]
    assert_reach_within_tolerance(sketches.estimate_video_reach(plays_df), exact_rows)


def test_reach_counts_empty_visitor_id_but_not_null(spark):
    plays_df = make_df(
        spark,
        "stored_plays",
        [
            make_play("m1", None, count=3),
            make_play("m2", ""),
            make_play("m2", ""),
            make_play(None, "v1"),
        ],
    )
    assert_rows(
        sketches.estimate_video_reach(plays_df),
        [("m1", 3, 0), ("m2", 2, 1), (None, 5, 1)],
    )


def test_reach_by_period(spark, data_dir):
    exact_sql = f"""SELECT country, grain, date_trunc(grain, date)::DATE, sum(play_count), count(DISTINCT visitor_id)
                FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {ENRICHED_PLAYS})
                WHERE date IS NOT NULL AND visitor_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""
    assert_reach_within_tolerance(
        estimates.reach_summary_rollup(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT media_id, list(watched_percent ORDER BY watched_percent) FROM stored_plays
               WHERE media_id IS NOT NULL AND NOT isnan(watched_percent) GROUP BY media_id"""
    percents_by_media = dict(fetch_sql_rows(data_dir, exact_sql))
    for media_id, event_count, *quantiles in rows_of(
        estimates.approx_watch_quantiles(spark, data_dir)
    ):
        percents = percents_by_media.pop(media_id)
        assert event_count == len(percents) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.9), quantiles):
            lower_rank = bisect.bisect_left(percents, value)
            upper_rank = bisect.bisect_right(percents, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * event_count + 1
                and upper_rank >= (probability - 0.01) * event_count - 1
            )
    assert not percents_by_media


def test_quantiles_of_high_volume_video(spark):
    plays_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'m1' AS media_id", "id / 2000 AS watched_percent"
    )
    assert sketches.estimate_watch_quantiles(plays_df).first()[2:] == pytest.approx(
        (25, 50, 75, 90), abs=0.2
    )


def test_heavy_hitter_ips(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        "SELECT ip, count(*) FROM landing_events WHERE ip IS NOT NULL GROUP BY ip",
    )
    assert_heavy_hitters(
        estimates.heavy_addresses(spark, data_dir), Counter(dict(exact_rows))
    )


def test_heavy_hitter_ips_when_cardinality_far_exceeds_sketch_capacity(spark):
    ip_expr = """CASE WHEN id % 500 = 0 THEN '' WHEN id % 1100 = 1 THEN 'light' WHEN id % 3 = 0 THEN 'gateway'
                 ELSE string(id) END AS ip"""
    events_df = spark.range(300_000, numPartitions=12).selectExpr(ip_expr)
    assert_heavy_hitters(
        sketches.find_heavy_hitter_ips(events_df),
        Counter(ip for ip, in rows_of(events_df)),
    )
