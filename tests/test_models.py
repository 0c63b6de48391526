"""Evaluate the models on held-out plays, independently of the metrics they report."""

import logging
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward_dataset import generate_edge_case_tables
from tests.comparison import assert_rows, get_executed_plan, rows_of, fetch_sql_rows
from tests.samples import at, make_df, make_play, write_dataset
from watchlake.models import recommendations, segments
from watchlake.models.recommendations import Recommender
from watchlake.plans import predictions
from watchlake.plans.predictions import CUT
from watchlake.plans.sql_fragments import (
    ENRICHED_PLAYS,
    PLAYS_WITH_TIMESTAMP,
    VISITOR_PLAYS,
    instant,
)

BEFORE_CUTOFF_FILTER = f"date < DATE '{CUT}'"
PREDICTORS = [
    predictions.daily_plays_forecast,
    predictions.return_propensity,
    predictions.video_recommendations,
]


@pytest.fixture
def reports(caplog):
    """Return a callable that lists the model reports logged so far."""
    caplog.set_level(logging.INFO, logger="watchlake")
    return lambda: [
        record.args[1]
        for record in caplog.records
        if record.name == "watchlake.jobs.publish"
    ]


def test_forecast_beats_last_week_baseline(spark, data_dir, reports):
    daily_plays_sql = f"SELECT country, date::DATE, sum(play_count) FROM {ENRICHED_PLAYS} WHERE date IS NOT NULL GROUP BY ALL"
    actual = Counter(
        {
            (country, day): plays
            for country, day, plays in fetch_sql_rows(data_dir, daily_plays_sql)
        }
    )
    rows = rows_of(predictions.daily_plays_forecast(spark, data_dir))

    countries = {
        country for country, day in actual if country is not None and day < CUT
    }
    expected_keys = [
        (country, CUT + timedelta(days_ahead))
        for country in countries
        for days_ahead in range(14)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    for country, day, forecast, baseline in rows:
        assert (
            forecast >= 0
            and baseline == actual[country, CUT + timedelta(day.weekday() - 7)]
        )
    error, baseline_error = (
        sum(abs(row[column] - actual[row[:2]]) for row in rows) for column in (2, 3)
    )
    assert error < 0.9 * baseline_error
    assert (
        reports()[0]["forecast_error"],
        reports()[0]["baseline_error"],
    ) == pytest.approx((error, baseline_error))


def test_return_propensity_has_high_auc_and_matches_return_rate(
    spark, data_dir, reports
):
    visitors_sql = f"""SELECT visitor_id, count(*) FILTER ({BEFORE_CUTOFF_FILTER}) AS plays, max(date) FILTER ({BEFORE_CUTOFF_FILTER}),
                          bool_or(NOT {BEFORE_CUTOFF_FILTER} AND date < DATE '{CUT}' + 14)
                   FROM {VISITOR_PLAYS} GROUP BY visitor_id HAVING plays > 0"""
    expected = sorted(fetch_sql_rows(data_dir, visitors_sql))
    rows = sorted(rows_of(predictions.return_propensity(spark, data_dir)))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]

    returned = np.array([row[3] for row in expected])
    probability = pd.Series([row[3] for row in rows])
    roc_auc = (probability.rank()[returned].mean() - (returned.sum() + 1) / 2) / (
        ~returned
    ).sum()
    assert (
        probability.between(0, 1).all()
        and abs(probability.mean() - returned.mean()) < 0.05
    )
    assert roc_auc > 0.75
    assert reports()[0]["roc_auc"] == pytest.approx(roc_auc, abs=1e-3)


def test_watch_depth_model_beats_mean_baseline(spark, data_dir, reports):
    summary_sql = f"""SELECT avg(watched_percent) FILTER ({BEFORE_CUTOFF_FILTER}), count(*) FILTER (NOT {BEFORE_CUTOFF_FILTER})
                  FROM {PLAYS_WITH_TIMESTAMP} WHERE watched_percent BETWEEN 0 AND 100"""
    [(train_mean, holdout_count)] = fetch_sql_rows(data_dir, summary_sql)
    actual, predicted = np.array(
        [row[3:] for row in rows_of(predictions.watch_depth_model(spark, data_dir))]
    ).T
    rmses = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert (
        len(actual) == holdout_count and 0 <= predicted.min() and predicted.max() <= 100
    )
    assert rmses[0] < 0.95 * rmses[1]
    assert [reports()[0]["model_rmse"], reports()[0]["baseline_rmse"]] == pytest.approx(
        rmses
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, reports
):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_visitor = defaultdict(list)
    views_sql = f"SELECT visitor_id, media_id, {BEFORE_CUTOFF_FILTER} FROM {VISITOR_PLAYS} WHERE media_id IS NOT NULL"
    for visitor, media, is_before_cutoff in fetch_sql_rows(data_dir, views_sql):
        (seen if is_before_cutoff else holdout)[visitor].add(media)
    viewer_counts = Counter(media for videos in seen.values() for media in videos)
    for visitor, *entry in sorted(
        rows_of(predictions.video_recommendations(spark, data_dir))
    ):
        recs_by_visitor[visitor].append(entry)

    assert recs_by_visitor.keys() == seen.keys()
    hits = []
    for visitor, entries in recs_by_visitor.items():
        ranks, videos, scores = zip(*entries)
        unseen = viewer_counts.keys() - seen[visitor]
        assert ranks == tuple(range(1, 11)) and len(unseen & set(videos)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        if relevant := holdout[visitor] & unseen:
            popular = sorted(unseen, key=lambda media: (-viewer_counts[media], media))[
                :10
            ]
            hits.append(
                [not relevant.isdisjoint(videos), not relevant.isdisjoint(popular)]
            )
    hit_rates = np.mean(hits, axis=0)
    assert hit_rates[0] > hit_rates[1]
    assert [
        reports()[0]["hit_rate"],
        reports()[0]["popularity_hit_rate"],
    ] == pytest.approx(hit_rates)


def test_recommends_all_unseen_videos_when_few_remain(spark):
    video_counts = {"all": 40, "most": 37}
    rows = [
        make_play(f"m{i}", visitor, at(i))
        for visitor, count in video_counts.items()
        for i in range(count)
    ]
    recommended_df = Recommender(
        make_df(spark, "stored_plays", [*rows, make_play("new", "most", at(days=80))]),
        CUT,
    ).recommend()
    assert_rows(
        recommended_df.select("visitor_id", "media_id"),
        [("most", f"m{i}") for i in (37, 38, 39)],
    )


def test_recommender_scales_partitions_with_candidates_and_matches_brute_force(
    spark, monkeypatch
):
    overrides = {
        "OFFERS_PER_TASK": 40,
        "VIDEOS_PER_LANE": 3,
        "POPULAR_HEAD": 12,
        "PAGE_ENTRIES": 2,
        "VIEWERS_PER_COPY": 1,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(recommendations, name, value)
    seen = {
        f"v{key}": [f"m{(key + step * (1 + key % 4)) % 37}" for step in range(1 + key)]
        for key in range(20)
    }
    rows = [
        make_play(video, visitor, at(step))
        for visitor, videos in seen.items()
        for step, video in enumerate(videos)
    ]
    model = Recommender(make_df(spark, "stored_plays", rows), CUT)
    popularity = dict(rows_of(model.catalog.drop("rank")))
    affinity = {
        (played, video): value for played, video, value in rows_of(model.affinities)
    }

    expected = []
    weight = recommendations.TASTE_WEIGHT
    for visitor, videos in seen.items():
        scores = {
            video: weight * max(affinity.get((played, video), 0) for played in videos)
            + (1 - weight) * share
            for video, share in popularity.items()
            if video not in videos
        }
        top_videos = sorted(scores, key=lambda video: (-scores[video], video))[:10]
        expected += [
            (visitor, rank, video, scores[video])
            for rank, video in enumerate(top_videos, 1)
        ]
    recommended_df = model.recommend()
    assert_rows(recommended_df, expected)
    num_partitions = re.search(
        r"hashpartitioning\(visitor_id#\d+, lane#\w+, (\d+)\)",
        get_executed_plan(recommended_df),
    )[1]
    assert int(num_partitions) > 4 * len(rows) / 40


def test_segments_have_low_within_cluster_variance(spark, data_dir, reports):
    segments_df = predictions.viewer_segments(spark, data_dir)
    features_sql = """SELECT visitor_id, count(*), count(DISTINCT media_id), avg(watched_percent) FROM stored_plays
                WHERE visitor_id IS NOT NULL AND watched_percent BETWEEN 0 AND 100 GROUP BY visitor_id"""
    assert_rows(segments_df.drop("segment"), fetch_sql_rows(data_dir, features_sql))

    plays, videos, depth, segment = np.array(
        [row[1:] for row in rows_of(segments_df)]
    ).T
    features = pd.DataFrame(
        {"often": np.log1p(plays), "widely": np.log1p(videos), "deeply": depth}
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert inertia < 0.4 * features.size
    assert {report["segment"]: report["visitors"] for report in reports()} == Counter(
        segment
    )
    assert set(segment) == {0, 1, 2, 3}


@pytest.mark.parametrize("percents, count", [([0.1] * 7, 1), ([10.0, 10.0, 90.0], 2)])
def test_handles_fewer_distinct_points_than_segments(spark, percents, count):
    rows = [
        make_play("m1", f"v{i}", percent=percent) for i, percent in enumerate(percents)
    ]
    segments_df = segments.viewer_segments(make_df(spark, "stored_plays", rows))
    assert {row.segment for row in segments_df.collect()} == set(range(count))


def write_modified_dataset(source_dir: str, output_dir, plays_sql: str) -> str:
    visitors = fetch_sql_rows(source_dir, "FROM stored_visitors")
    return write_dataset(
        output_dir,
        stored_plays=fetch_sql_rows(source_dir, plays_sql),
        stored_visitors=visitors,
    )


@pytest.mark.parametrize("query", PREDICTORS)
def test_holdout_plays_do_not_leak_into_predictions(
    spark, small_data_dir, tmp_path, query
):
    train_only_dir = write_modified_dataset(
        small_data_dir, tmp_path, f"FROM stored_plays WHERE {instant('date')} < '{CUT}'"
    )
    assert_rows(query(spark, train_only_dir), rows_of(query(spark, small_data_dir)))


def test_holdout_labels_do_not_leak_into_watch_depth_predictions(
    spark, small_data_dir, tmp_path
):
    flipped_percent = f"CASE WHEN {instant('date')} >= '{CUT}' THEN 100 - watched_percent ELSE watched_percent END"
    plays_sql = (
        f"SELECT * REPLACE ({flipped_percent} AS watched_percent) FROM stored_plays"
    )
    datasets = (
        write_modified_dataset(small_data_dir, tmp_path, plays_sql),
        small_data_dir,
    )
    flipped_df, original_df = (
        predictions.watch_depth_model(spark, dataset).drop("watched_percent")
        for dataset in datasets
    )
    assert_rows(flipped_df, rows_of(original_df))


@pytest.mark.parametrize(
    "query", [*PREDICTORS, predictions.watch_depth_model, predictions.viewer_segments]
)
@pytest.mark.parametrize("data", ["awkward", "two visitors"])
def test_edge_case_and_tiny_datasets_give_finite_results(spark, tmp_path, query, data):
    plays = [
        make_play("m1", "v1"),
        make_play("m1", "v2"),
        make_play("m2", "v1", at(days=70)),
        make_play(None, None, at(days=80)),
    ]
    tiny_tables = {"stored_plays": plays, "stored_visitors": [("v2", None, "US")]}
    rows = rows_of(
        query(
            spark,
            write_dataset(
                tmp_path,
                **(
                    generate_edge_case_tables(seed=1)
                    if data == "awkward"
                    else tiny_tables
                ),
            ),
        )
    )
    assert rows and all(row[-1] is not None for row in rows)
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()
