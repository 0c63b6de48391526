"""Streaming aggregations of plays and exact unique visitors, per day and per title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from watchlake.functions import exact_sums
from watchlake.lake import Lake
from watchlake.operators import silver
from watchlake.operators.frames import deduplicate_by_max, lookup_join, filter_not_null
from watchlake.schemas import EVENT_KEY
from watchlake.sources.merge_target import MergeTarget
from watchlake.sources.tables import append_rows, cluster_for_write, read_partitions
from watchlake.streaming.deliveries import deduplicate_keys, is_new, with_batch_time
from watchlake.streaming.dimensions import join_dimension
from watchlake.streaming.live_table import LiveTable
from watchlake.streaming.runner import Trigger

DAILY_TREND = LiveTable("daily_trend", "day date, plays bigint, unique_visitors bigint")
VIDEO_PERFORMANCE = LiveTable(
    "video_performance",
    "title string, plays bigint, unique_visitors bigint, avg_watched_pct double",
    upkeep=(f"percent_sum array<{exact_sums.TERM_TYPE}>", "percent_count bigint"),
)

_REVISIONS_SCHEMA = "media_id string, visitor_id string, captured_timestamp string, percent double, batch_id bigint, day date"


def start_daily_trend(
    landed: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Start the stream that maintains `DAILY_TREND`: plays and exact unique visitors per UTC day."""

    def merge_batch(target: MergeTarget, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.select("day", *_play_and_visitor_deltas(lit(True)))
        target.rewrite(_apply_deltas(target, deltas, "day"), str(batch_id))

    events = filter_not_null(
        silver.with_event_day(landed.select(*silver.landed_event_key())), "day"
    )
    return DAILY_TREND.maintain(
        deduplicate_keys(_to_plays_and_visits(events)), merge_batch, lake, trigger
    )


def start_video_performance(
    landed: DataFrame, media: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Start the stream that maintains `VIDEO_PERFORMANCE` for each title in `media`.

    Tracks plays, exact unique visitors and average percent watched. When a later extraction revises an
    event, its previous percent is retracted exactly. To find that value, a batch reads the revision log
    only for the days of its revised events. Titles are part of the state key, so after renaming videos
    in `media`, replay the history into a new lake.
    """
    revision_log = lake.stream_state("video_performance_revisions")

    def merge_batch(target: MergeTarget, changes: DataFrame, batch_id: int) -> None:
        revised = silver.with_event_day(changes.where("NOT is_new"))
        # Safe to collect: there is at most one row per calendar day.
        days = [
            day
            for (day,) in revised.select(col("day").cast("string")).distinct().collect()
        ]
        history = read_partitions(
            target.spark,
            revision_log,
            StructType.fromDDL(_REVISIONS_SCHEMA),
            "day",
            days,
        )
        previous = _with_previous_percent(
            revised, history.where(col("batch_id") < batch_id).drop("day")
        )
        if days:
            log_entries = revised.select(
                *EVENT_KEY,
                "percent",
                lit(batch_id).cast("long").alias("batch_id"),
                "day",
            )
            append_rows(cluster_for_write(log_entries, "day"), revision_log, "day")

        additions = changes.select(
            "title", *_play_and_visitor_deltas(col("is_new")), *_percent_deltas(sign=1)
        )
        retractions = previous.select(
            "title", *_play_and_visitor_deltas(lit(False)), *_percent_deltas(sign=-1)
        )
        target.rewrite(
            _apply_performance_deltas(target.read(), additions.union(retractions)),
            str(batch_id),
        )

    events = silver.conform(landed).select(
        *EVENT_KEY, "extracted_at", "watched_percent"
    )
    enriched = join_dimension(
        events, filter_not_null(media, "title").select("media_id", "title"), "media_id"
    )
    return VIDEO_PERFORMANCE.maintain(
        _get_new_or_revised_events(_to_plays_and_visits(enriched)),
        merge_batch,
        lake,
        trigger,
    )


def _to_plays_and_visits(events: DataFrame) -> DataFrame:
    """Explode each event into a play row and, for known visitors, a visit row with null media ID and timestamp.

    A single deduplication can then find both the new plays and the new visitors per day or title.
    """
    is_play = col("is_play")
    exploded = events.withColumn("is_play", explode(lit([True, False])))
    exploded = exploded.where(is_play | col("visitor_id").isNotNull())
    return exploded.withColumns(
        {name: when(is_play, col(name)) for name in ("media_id", "captured_timestamp")}
    )


def _get_new_or_revised_events(plays_and_visits: DataFrame) -> DataFrame:
    """Return each batch's new plays and visits, plus existing plays whose latest version first arrived in that batch.

    Each row includes `is_new`, the current `percent` and the originally counted `first_percent`.
    """
    version = struct("extracted_at", "watched_percent")
    latest = F.max(
        struct(version.alias("copy"), (-col("batch_time")).alias("earliness"))
    )
    first_version = F.max(struct(-col("batch_time"), version.alias("copy")))["copy"]
    by_event = with_batch_time(plays_and_visits).groupBy("title", "is_play", *EVENT_KEY)
    changes = by_event.agg(
        is_new(),
        (col("is_play") & (-latest["earliness"] == F.max("batch_time"))).alias(
            "is_revised"
        ),
        latest["copy"]["watched_percent"].alias("percent"),
        first_version["watched_percent"].alias("first_percent"),
    )
    return changes.where("is_new OR is_revised")


def _with_previous_percent(revised: DataFrame, prior_revisions: DataFrame) -> DataFrame:
    """Return revised events with their previously counted `percent`: the last revision's, or else `first_percent`."""
    events = revised.select(*EVENT_KEY, "title", "is_play")
    originals = revised.select(*events.columns, col("first_percent").alias("percent"))
    versions = lookup_join(prior_revisions, events, EVENT_KEY, "inner").unionByName(
        originals, allowMissingColumns=True
    )
    return deduplicate_by_max(versions, EVENT_KEY, ["batch_id"])


def _play_and_visitor_deltas(condition: Column) -> list[Column]:
    """Return per-row deltas for `plays` and `unique_visitors`, counting only rows that match `condition`."""
    is_play = col("is_play")
    return [
        (condition & is_play).cast("long").alias("plays"),
        (condition & ~is_play).cast("long").alias("unique_visitors"),
    ]


def _percent_deltas(sign: int) -> list[Column]:
    """Return a play's deltas to the sum and count used to average `percent`. `sign` is 1 to add or -1 to retract."""
    play_percent = when(col("is_play"), col("percent"))
    return [
        exact_sums.to_term(sign * play_percent).alias("term"),
        (sign * play_percent.isNotNull().cast("long")).alias("percent_count"),
    ]


def _apply_performance_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add `deltas`, which may be negative, to the existing `VIDEO_PERFORMANCE` rows."""
    count_cols = ["plays", "unique_visitors", "percent_count"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    combined = deltas.unionByName(
        existing.select("title", *count_cols), allowMissingColumns=True
    )
    combined = combined.unionByName(
        existing.select("title", explode("percent_sum").alias("term")),
        allowMissingColumns=True,
    )
    by_scale = combined.groupBy("title", "term.scale").agg(
        *sum_exprs, F.sum("term.units").alias("units")
    )
    terms = sort_array(collect_list(when(col("units") != 0, struct("scale", "units"))))
    by_title = by_scale.groupBy("title").agg(*sum_exprs, terms.alias("percent_sum"))
    return by_title.withColumn(
        "avg_watched_pct",
        exact_sums.mean_of_terms(col("percent_sum"), col("percent_count")),
    )


def _apply_deltas(target: MergeTarget, deltas: DataFrame, key: str) -> DataFrame:
    """Add `deltas` to the target table's existing measures, grouped by `key`."""
    combined = target.read().select(*deltas.columns).union(deltas)
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in deltas.columns if name != key)
    )
