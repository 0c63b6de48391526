"""Visitor behavior over time: sessionization, video transitions and burst detection.

Most visitors have few plays, so a window partitioned by visitor is sufficient. However, a kiosk or
crawler can account for a large share of all plays. To handle this skew, plays are first counted per
visitor, and heavy visitors' plays are distributed across tasks, however close together they are in time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from watchlake.functions.times import shift_timestamp, to_time_bucket
from watchlake.operators.frames import dated, lookup_join, filter_not_null
from watchlake.operators.metrics import avg_watched_pct, total_plays
from watchlake.operators.ranking import with_row_number, with_running_total
from watchlake.scratch import materialize, materialize_measured

SESSION_GAP = timedelta(minutes=30)
# Maximum number of plays per visitor to sort in a single task.
HEAVY_VISITOR_PLAY_THRESHOLD = 10_000

_Transform = Callable[[DataFrame], DataFrame]


def with_session(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Label each of a visitor's (`session_start`, `session_end`) spans with the start time of its `session`."""
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    max_prior_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        max_prior_end.isNull()
        | (col("session_start") > shift_timestamp(max_prior_end, gap)),
        col("session_start"),
    )
    return spans.withColumn("session", new_start).withColumn(
        "session", F.max("session").over(visitor_window)
    )


def build_activity_spans(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate timestamped plays per visitor and time bucket (`slot`) of length `gap`.

    Plays in the same bucket always share a session, and the date range bounds the buckets per visitor.
    """
    return plays.groupBy(
        "visitor_id", to_time_bucket(col("date"), gap).alias("slot")
    ).agg(
        F.min("date").alias("session_start"),
        F.max("date").alias("session_end"),
        count("*").alias("plays"),
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans, such as stored sessions and new activity, that are at most `gap` apart."""
    sessions = with_session(spans, gap).groupBy("visitor_id", "session")
    merged = sessions.agg(
        F.max("session_end").alias("session_end"), F.sum("plays").alias("plays")
    )
    return merged.withColumnRenamed("session", "session_start")


def viewing_sessions(
    plays: DataFrame,
    gap: timedelta = SESSION_GAP,
    busy_plays: int = HEAVY_VISITOR_PLAY_THRESHOLD,
) -> DataFrame:
    """Return one row per visitor session, starting a new session after inactivity longer than `gap`."""

    def sessionize_by_play(df: DataFrame) -> DataFrame:
        spans = df.withColumns(
            {"session_start": col("date"), "session_end": col("date")}
        )
        return _aggregate_sessions(with_session(spans, gap))

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        bucket_sessions = with_session(build_activity_spans(df, gap), gap).select(
            "visitor_id", "slot", "session"
        )
        bucketed = df.withColumn("slot", to_time_bucket(col("date"), gap))
        return _aggregate_sessions(
            lookup_join(bucketed, bucket_sessions, ["visitor_id", "slot"])
        )

    return _apply_with_skew_split(
        plays, busy_plays, ordinary=sessionize_by_play, busy=sessionize_by_bucket
    )


def filter_journey_plays(plays: DataFrame) -> DataFrame:
    """Return plays usable for journey analysis: those with a valid timestamp and non-null visitor and video ids."""
    return dated(filter_not_null(plays, "visitor_id", "media_id")).select(
        "visitor_id", "media_id", "date"
    )


def count_video_transitions(
    plays: DataFrame,
    gap: timedelta = SESSION_GAP,
    busy_plays: int = HEAVY_VISITOR_PLAY_THRESHOLD,
) -> DataFrame:
    """Count how often a play of `from_media` was followed within `gap` by a play of another video, `to_media`.

    Each visitor's plays are ordered by timestamp and then by video id.
    """
    video_plays = filter_not_null(plays, "media_id").select(
        "visitor_id", "date", "media_id"
    )
    transitions = _apply_with_skew_split(
        video_plays, busy_plays, ordinary=_lag_by_window, busy=_lag_by_self_join
    ).where(
        (col("previous.media_id") != col("media_id"))
        & (col("date") <= shift_timestamp(col("previous.date"), gap))
    )
    pairs = transitions.groupBy(
        col("previous.media_id").alias("from_media"), col("media_id").alias("to_media")
    )
    return pairs.agg(count("*").alias("moves"))


def compute_transition_shares(
    plays: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return `count_video_transitions` with each pair's `share` of all transitions from its source video."""
    transitions = materialize(count_video_transitions(plays, gap), "moves")
    outgoing = transitions.groupBy("from_media").agg(F.sum("moves").alias("outgoing"))
    share = col("moves") / col("outgoing")
    return lookup_join(transitions, outgoing, "from_media").select(
        *transitions.columns, share.alias("share")
    )


def detect_burst_visitors(
    plays: DataFrame, duration: timedelta = timedelta(minutes=10), min_plays: int = 20
) -> DataFrame:
    """Return visitors with at least `min_plays` plays in a sliding window of `duration`, and their peak count.

    Both window bounds are inclusive. A burst covers at most two time buckets of length `duration`, so one
    of them contains at least half of its plays. Filtering on bucket counts prunes nearly all visitors
    before any plays are sorted.
    """
    visitor_plays = filter_not_null(plays, "visitor_id").select("visitor_id", "date")
    bucket_counts = (
        dated(visitor_plays)
        .groupBy("visitor_id", to_time_bucket(col("date"), duration))
        .count()
    )
    candidates = materialize(
        bucket_counts.where(2 * col("count") >= min_plays)
        .select("visitor_id")
        .distinct(),
        "suspects",
    )
    rolling_counts = _compute_rolling_play_counts(
        dated(lookup_join(visitor_plays, candidates, "visitor_id", "left_semi")),
        duration,
    )
    peaks = rolling_counts.groupBy("visitor_id").agg(
        F.max("level").alias("peak_plays"),
        min_by("at", struct(-col("level"), "at")).alias("peak_at"),
        F.sum("plays").alias("plays"),
    )
    return peaks.where(col("peak_plays") >= min_plays)


def _apply_with_skew_split(
    plays: DataFrame, busy_plays: int, ordinary: _Transform, busy: _Transform
) -> DataFrame:
    """Transform timestamped plays with `busy` for visitors with over `busy_plays` plays, and `ordinary` for the rest."""
    visitor_plays = filter_not_null(plays, "visitor_id")
    heavy_counts = (
        visitor_plays.groupBy("visitor_id").count().where(col("count") > busy_plays)
    )
    heavy_visitors, metrics = materialize_measured(
        heavy_counts, "busy-visitors", visitors=count("*")
    )
    if not metrics["visitors"]:
        return ordinary(dated(visitor_plays))
    regular_plays, heavy_plays = (
        dated(lookup_join(visitor_plays, heavy_visitors, "visitor_id", how))
        for how in ("anti", "semi")
    )
    return ordinary(regular_plays).unionByName(busy(heavy_plays))


def _aggregate_sessions(sessionized_plays: DataFrame) -> DataFrame:
    return sessionized_plays.groupBy(
        "visitor_id", col("session").alias("session_start")
    ).agg(
        F.max("date").alias("session_end"),
        total_plays(),
        count_distinct("media_id").alias("videos"),
        avg_watched_pct(),
    )


def _lag_by_window(plays: DataFrame) -> DataFrame:
    visitor_window = Window.partitionBy("visitor_id").orderBy("date", "media_id")
    return plays.withColumn(
        "previous", lag(struct("date", "media_id")).over(visitor_window)
    )


def _lag_by_self_join(plays: DataFrame) -> DataFrame:
    numbered = with_row_number(plays, ["visitor_id", "date", "media_id"], "position")
    previous = numbered.select(
        "visitor_id",
        (col("position") + 1).alias("position"),
        struct("date", "media_id").alias("previous"),
    )
    return numbered.join(previous, ["visitor_id", "position"]).drop("position")


def _compute_rolling_play_counts(plays: DataFrame, duration: timedelta) -> DataFrame:
    """Return each visitor's rolling play count over `duration` (`level`) and new `plays` at each change time (`at`).

    Each play contributes +1 at its timestamp and -1 just after `duration` has elapsed. A visitor's deltas
    therefore sum to zero, so one global running total works for all visitors. This is linear in the number
    of plays, whereas a sliding window frame is quadratic in the size of a burst.
    """
    expiry = shift_timestamp(col("date"), duration + timedelta(microseconds=1))
    deltas = array(
        struct(col("date").alias("at"), lit(1).alias("step")),
        struct(expiry.alias("at"), lit(-1).alias("step")),
    )
    grouped = plays.select("visitor_id", inline(deltas)).groupBy("visitor_id", "at")
    net_changes = grouped.agg(
        F.sum("step").alias("change"), count_if(col("step") > 0).alias("plays")
    )
    return with_running_total(net_changes, col("change"), ["visitor_id", "at"], "level")
