"""Streaming jobs that track return visits and viewing sessions per visitor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, collect_list, count, flatten
from pyspark.sql.streaming import StreamingQuery

from watchlake.lake import Lake
from watchlake.operators import sessions, silver
from watchlake.operators.frames import dated, filter_not_null, with_timestamp
from watchlake.operators.ranking import get_top_n_per_group
from watchlake.streaming.deliveries import deduplicate_keys
from watchlake.streaming.live_table import LiveLog
from watchlake.streaming.runner import Trigger


def _combine_loyalty(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per visitor.

    Each visitor has only a few summaries, and the two earliest timestamps overall are always
    among the two earliest of each summary.
    """
    timestamps = array_sort(flatten(collect_list(array("first_seen", "returned_at"))))
    return summaries.groupBy("visitor_id").agg(
        F.sum("plays").alias("plays"),
        (F.sum("plays") > 1).alias("is_returning"),
        timestamps[0].alias("first_seen"),
        timestamps[1].alias("returned_at"),
        F.max("last_seen").alias("last_seen"),
    )


def build_session_log(gap: timedelta = sessions.SESSION_GAP) -> LiveLog:
    """Define the viewing sessions table, where inactivity longer than `gap` ends a session."""
    schema = "visitor_id string, session_start timestamp, session_end timestamp, plays bigint"
    return LiveLog(
        "viewing_sessions", schema, lambda spans: sessions.merge_spans(spans, gap)
    )


VIEWING_SESSIONS = build_session_log()
VISITOR_LOYALTY = LiveLog(
    "visitor_loyalty",
    "visitor_id string, plays bigint, is_returning boolean, "
    "first_seen timestamp, returned_at timestamp, last_seen timestamp",
    _combine_loyalty,
)


def start_visitor_loyalty(
    landed: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Start the stream that maintains `VISITOR_LOYALTY`: plays and first, second and last event times per visitor."""

    def summarize_batch(batch: DataFrame) -> DataFrame:
        events = with_timestamp(batch, "captured_timestamp", "seen_at")
        totals = events.groupBy("visitor_id").agg(
            count("*").alias("plays"), F.max("seen_at").alias("last_seen")
        )
        first_two_events = get_top_n_per_group(
            filter_not_null(events, "seen_at"), "visitor_id", ["seen_at"], 2
        )
        earliest_times = first_two_events.selectExpr(
            "visitor_id", "seen_at AS first_seen", "timestamp(NULL) AS returned_at"
        )
        return _combine_loyalty(
            totals.unionByName(earliest_times, allowMissingColumns=True)
        )

    return VISITOR_LOYALTY.maintain(
        _deduplicate_visitor_events(landed), summarize_batch, lake, trigger
    )


def start_viewing_sessions(
    landed: DataFrame,
    lake: Lake,
    trigger: Trigger = None,
    gap: timedelta = sessions.SESSION_GAP,
) -> StreamingQuery:
    """Start the stream that maintains `build_session_log(gap)`. Late events can extend or merge existing sessions."""

    def summarize_batch(batch: DataFrame) -> DataFrame:
        return sessions.merge_spans(
            sessions.build_activity_spans(
                dated(batch, "captured_timestamp", "date"), gap
            ),
            gap,
        )

    return build_session_log(gap).maintain(
        _deduplicate_visitor_events(landed), summarize_batch, lake, trigger
    )


def _deduplicate_visitor_events(landed: DataFrame) -> DataFrame:
    return deduplicate_keys(
        filter_not_null(landed.select(*silver.landed_event_key()), "visitor_id")
    )
