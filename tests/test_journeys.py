"""Tests for sessionization, video transitions, burst detection and graph algorithms against brute-force results."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.comparison import assert_rows, get_executed_plan, rows_of
from tests.samples import at, make_df, landed, make_play
from watchlake.operators import centrality, components, identity, related, sessions
from watchlake.scratch import materialize
from watchlake.session import default_settings

HALF_HOUR = timedelta(minutes=30)
INVALID_PLAYS = [
    make_play("m0", None),
    make_play("m0", "v0", None),
    make_play("m0", "v0", "pending"),
]


@pytest.fixture(scope="module")
def timelines():
    """Return sorted (timestamp, video) pairs per visitor, with many ties and gaps at or just above the thresholds."""
    rng, plays_by_visitor = random.Random(7), {}
    for visitor in ["", *(f"v{i}" for i in range(8))]:
        gaps = rng.choices(
            [0, 0.25, 1, 5, 10, 30, 30 + 1e-7, 900],
            [4, 12, 3, 1, 1, 1, 1, 1],
            k=rng.randint(1, 150),
        )
        plays_by_visitor[visitor] = sorted(
            (at(minutes), f"m{rng.randrange(5)}")
            for minutes in itertools.accumulate(gaps)
        )
    return plays_by_visitor


@pytest.fixture(scope="module")
def plays(spark, timelines):
    rows = [
        make_play(media, visitor, ts)
        for visitor, timeline in timelines.items()
        for ts, media in timeline
    ]
    random.Random(1).shuffle(rows)
    return make_df(spark, "stored_plays", rows + INVALID_PLAYS)


@pytest.mark.parametrize("busy_plays", [0, 70, sessions.HEAVY_VISITOR_PLAY_THRESHOLD])
def test_sessions_match_brute_force(plays, timelines, busy_plays):
    expected = []
    for visitor, timeline in timelines.items():
        boundaries = [
            i
            for i in range(1, len(timeline))
            if timeline[i][0] - timeline[i - 1][0] > HALF_HOUR
        ]
        for start, end in itertools.pairwise([0, *boundaries, len(timeline)]):
            times, videos = zip(*timeline[start:end])
            expected.append(
                (visitor, times[0], times[-1], len(times), len(set(videos)), 50.0)
            )
    assert_rows(sessions.viewing_sessions(plays, busy_plays=busy_plays), expected)


@pytest.mark.parametrize("busy_plays", [0, 70, sessions.HEAVY_VISITOR_PLAY_THRESHOLD])
def test_video_transitions_match_brute_force(plays, timelines, busy_plays, as_if_large):
    transitions = Counter(
        (source, target)
        for timeline in timelines.values()
        for (source_ts, source), (target_ts, target) in itertools.pairwise(timeline)
        if source != target and target_ts - source_ts <= HALF_HOUR
    )
    assert_rows(
        sessions.count_video_transitions(plays, busy_plays=busy_plays),
        [(*pair, count) for pair, count in transitions.items()],
    )


@pytest.mark.parametrize("min_plays", [1, 20])
def test_bursts_match_brute_force(plays, timelines, min_plays, as_if_large):
    expected = []
    for visitor, timeline in timelines.items():
        times = [ts for ts, _ in timeline]
        window_counts = [
            sum(end - timedelta(minutes=10) <= ts <= end for ts in times)
            for end in times
        ]
        if max(window_counts) >= min_plays:
            expected.append(
                (
                    visitor,
                    max(window_counts),
                    times[window_counts.index(max(window_counts))],
                    len(times),
                )
            )
    assert expected
    assert_rows(sessions.detect_burst_visitors(plays, min_plays=min_plays), expected)


def test_detects_burst_split_evenly_across_two_time_buckets(spark):
    rows = [
        make_play(f"m{i}", "v1", at(minutes)) for i in range(10) for minutes in (5, 15)
    ]
    assert_rows(
        sessions.detect_burst_visitors(make_df(spark, "stored_plays", rows)),
        [("v1", 20, at(15), 20)],
    )


def compute_top_overlaps(views, top_n):
    audiences = defaultdict(set)
    for media, visitor in views:
        audiences[media].add(visitor)
    for media, audience in audiences.items():
        ranked = sorted(
            (-len(audience & other_audience), other)
            for other, other_audience in audiences.items()
            if other != media
        )
        for rank, (negated_overlap, other) in enumerate(ranked[:top_n], start=1):
            if negated_overlap:
                yield media, rank, other, -negated_overlap, -negated_overlap / len(
                    audience | audiences[other]
                )


@pytest.mark.parametrize("seed, ordinary_limit", [(1, 1), (2, 4), (3, 30), (4, 1_000)])
def test_related_videos_are_exact_for_any_heavy_visitor_threshold(
    spark, seed, ordinary_limit
):
    rng = random.Random(seed)
    videos = [f"m{i}" for i in range(90)]
    videos_per_visitor = [90, 60, 60, 25, 12, 9, 9, 6, *rng.choices(range(1, 5), k=25)]
    views = [
        (media, f"v{i}")
        for i, size in enumerate(videos_per_visitor)
        for media in rng.sample(videos, size)
    ]
    views += [("alone", "loner"), ("", ""), ("m1", "")]
    df = make_df(
        spark,
        "stored_plays",
        [
            make_play(*view)
            for view in [*views, *views[:20], (None, "v1"), ("m1", None)]
        ],
    )
    assert_rows(
        related.find_related_videos(df, ordinary_limit=ordinary_limit),
        compute_top_overlaps(views, 5),
    )


@pytest.mark.parametrize("crawlers", [16, 70])
def test_independent_crawlers_are_counted_exactly_without_materializing_pairs(
    spark, monkeypatch, crawlers
):
    def spy_materialize(df, label):
        table = materialize(df, label)
        row_counts[label] = table.count()
        return table

    row_counts = {}
    rng = random.Random(crawlers)
    videos = [f"m{i}" for i in range(400)]
    monkeypatch.setattr(related, "materialize", spy_materialize)
    monkeypatch.setattr(related, "BLOCK_VIDEOS", 32)
    views = [
        (media, f"crawler{i}")
        for i in range(crawlers)
        for media in rng.sample(videos, 200)
    ]
    views += [
        (media, f"v{i}") for i in range(200) for media in rng.sample(videos[:40], 3)
    ]
    plays_df = make_df(spark, "stored_plays", [make_play(*view) for view in views])
    assert_rows(
        related.find_related_videos(plays_df, ordinary_limit=10),
        compute_top_overlaps(views, 5),
    )
    assert row_counts == {
        "views": len(views),
        "bitsets": len(videos),
        "candidates": len(videos),
    }


def test_large_catalog_crawlers_do_not_cause_pair_explosion(spark):
    """A self-join on these three visitors' videos would produce over ten billion rows."""
    videos = spark.range(100_000).selectExpr(
        "format_string('m%06d', id) AS media_id", "id"
    )
    exploded_df = videos.selectExpr("*", "explode(array(1, 2, 3)) AS n")
    crawler_views = exploded_df.where("id % n = 0").selectExpr(
        "media_id", "string(n) AS visitor_id"
    )
    related_df = related.find_related_videos(crawler_views).where(
        "media_id IN ('m000006', 'm099997')"
    )
    assert_rows(
        related_df.selectExpr(
            "int(substr(media_id, 2))",
            "int(substr(related_media, 2))",
            "shared_visitors",
        ),
        [(6, other, 3) for other in (0, 12, 18, 24, 30)]
        + [(99_997, other, 1) for other in range(5)],
    )


@pytest.mark.parametrize("links_per_batch", ["1", "7", "1000"])
def test_identity_resolution_is_transitive_and_ignores_gateway_ips(
    spark, monkeypatch, links_per_batch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", int(links_per_batch))
    chain = [f"c{i:02}" for i in range(40)]
    random.Random(3).shuffle(chain)
    linked_visitor_ips = [
        (key, f"link{i}")
        for i, pair in enumerate(itertools.pairwise(chain))
        for key in pair
    ]
    linked_visitor_ips += [(f"h{i:02}", "home") for i in range(20)] * 2 + [
        (None, "home")
    ]
    isolated_visitor_ips = [(f"g{i}", "gateway") for i in range(21)] + [
        ("", ""),
        ("a", ""),
        ("b", None),
        ("d", None),
    ]
    events = make_df(
        spark,
        "landing_events",
        [
            landed(visitor=key, ip=ip)
            for key, ip in linked_visitor_ips + isolated_visitor_ips
        ],
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        groups = identity.resolve_identities(events)
    assert_rows(
        groups,
        [(key, "c00", 40) for key in chain]
        + [(f"h{i:02}", "h00", 20) for i in range(20)]
        + [(key, key, 1) for key, _ in isolated_visitor_ips],
    )


def test_page_rank_matches_exact_solution_with_cycles_and_dangling_nodes(spark):
    nodes = ["loop1", "loop2", "feeder", "dead end", "isolated"]
    edges = [
        ("loop1", "loop2", 1.0),
        ("loop2", "loop1", 1.0),
        ("feeder", "loop1", 0.75),
        ("feeder", "dead end", 0.25),
    ]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / 5
    solution = np.linalg.solve(
        np.eye(5) - 0.85 * transition_matrix.T, np.full(5, 0.15 / 5)
    )

    scores = centrality.compute_page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "a string, b string, c double", edges),
    )
    assert dict(rows_of(scores)) == pytest.approx(dict(zip(nodes, solution)), rel=1e-9)


def test_page_rank_iterations_do_not_broadcast_edges_or_scores(spark, monkeypatch):
    plans = []
    original_materialize = centrality.materialize_measured

    def spy_materialize(df, label, **metrics):
        if label == "scores":
            plans.append(get_executed_plan(df))
        return original_materialize(df, label, **metrics)

    monkeypatch.setattr(centrality, "materialize_measured", spy_materialize)
    edges = make_df(
        spark, "a string, b string, c double", [("a", "b", 1.0), ("b", "a", 1.0)]
    )
    assert_rows(
        centrality.compute_page_rank(edges.select("a"), edges), [("a", 0.5), ("b", 0.5)]
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
