"""Ingest new events from an API poll into the landing zone.

State is saved only after the events are written. If a run fails in between, the next run writes them
again, which is safe because silver deduplicates events.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from watchlake.functions.json_text import set_json_fields
from watchlake.functions.times import as_utc, timestamp_literal, format_iso_timestamp
from watchlake.lake import Lake
from watchlake.operators import marks, paging, titles
from watchlake.scratch import materialize, working_tables
from watchlake.session import run_concurrently
from watchlake.sources import landing, state
from watchlake.sources.api_client import ApiClient
from watchlake.sources.files import StoragePath
from watchlake.sources.polling import CONNECTIONS, Poll, poll_api
from watchlake.sources.tables import append_rows

LOOKBACK = timedelta(hours=1)

logger = logging.getLogger(__name__)


@working_tables()
def poll_and_ingest(
    tracked: DataFrame,
    client: ApiClient,
    lake: Lake,
    started: datetime | None = None,
    connections: int = CONNECTIONS,
) -> None:
    """Poll the API, ingest events from the checkpoint to the run's start time, and save that time as the checkpoint.

    Events that occur during the run are deferred to the next run, even if they appear in a fetched page.
    """
    spark = tracked.sparkSession
    started = started or datetime.now(timezone.utc)
    checkpoint = state.read_checkpoint(spark, lake)
    poll = poll_api(
        tracked,
        client,
        str(StoragePath(spark, lake.polls).new_child(f"{started:%Y%m%d}")),
        connections,
    )
    validated_pages_df = paging.materialize_validated_pages(
        poll.tracked, poll.pages, recency=marks.recency_as_instant
    )
    pagination = paging.paginate(poll.tracked, poll.pages, judged=validated_pages_df)
    new_events_df = paging.get_new_events_json(
        pagination,
        poll.pages,
        lambda df: marks.filter_after_checkpoint_timestamp(df, checkpoint),
    )
    new_events_df = new_events_df.where(
        col("event_time").isNull() | (col("event_time") <= timestamp_literal(started))
    )
    _write_to_landing(
        new_events_df, paging.bad_tries(validated_pages_df), poll, lake, started
    )
    state.save_checkpoint(spark, lake, started)


@working_tables()
def ingest_since_checkpoint(poll: Poll, lake: Lake, run_time: datetime) -> None:
    """Ingest events after the lake's global checkpoint, then advance the checkpoint to `run_time`.

    The checkpoint advances even past failed pages and late-arriving events. Use `ingest_since_marks`
    when those must not be lost.
    """
    spark = poll.pages.sparkSession
    checkpoint = state.read_checkpoint(spark, lake)
    logger.info("landing events after %s in %s", checkpoint, lake.landing)
    pagination = paging.paginate(
        poll.tracked, poll.pages, recency=marks.recency_as_text
    )
    new_events_df = paging.get_new_events_json(
        pagination,
        poll.pages,
        lambda df: marks.filter_after_checkpoint_text(df, checkpoint),
    )
    _write_to_landing(
        new_events_df, paging.get_pagination_rejects(pagination), poll, lake, run_time
    )
    state.save_checkpoint(spark, lake, run_time)


def ingest_since_marks(
    poll: Poll, lake: Lake, run_time: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Ingest each video's events after its watermark minus `lookback`, and advance watermarks of fully read videos.

    Returns one row per tracked video with its old and new watermarks, ingested event count and failure flag.
    """
    watermarks_df = state.read_high_water_marks(poll.pages.sparkSession, lake)
    pagination = paging.paginate(
        poll.tracked, poll.pages, recency=marks.recency_as_instant
    )
    new_events_df = paging.get_new_events_json(
        pagination,
        poll.pages,
        lambda df: marks.filter_after_watermarks(df, watermarks_df, lookback=lookback),
    )
    new_events_df = materialize(
        new_events_df.select("media_id", "event", "event_time"), "fresh-events"
    )
    _write_to_landing(
        new_events_df, paging.get_pagination_rejects(pagination), poll, lake, run_time
    )

    progress_df = materialize(
        marks.advance_watermarks(
            paging.summarize_pagination(pagination), new_events_df, watermarks_df
        ),
        "ingest-progress",
    )
    state.append_marks(
        progress_df.where(~col("new_mark").eqNullSafe(col("old_mark"))),
        lake,
        "new_mark",
    )
    return progress_df


def recover_watermarks(
    tracked: DataFrame, landed_df: DataFrame, lake: Lake
) -> DataFrame:
    """Advance watermarks that lag behind the events in `landed_df`, and return each tracked video's watermarks."""
    watermarks_df = state.read_high_water_marks(landed_df.sparkSession, lake)
    progress_df = materialize(
        marks.marks_from_landed(tracked, landed_df, watermarks_df), "recovered-marks"
    )
    state.append_marks(progress_df.where("advanced"), lake, "new_mark")
    return progress_df


def _write_to_landing(
    events_df: DataFrame,
    rejected_pages_df: DataFrame,
    poll: Poll,
    lake: Lake,
    run_time: datetime,
) -> None:
    run_concurrently(
        events_df.sparkSession,
        lambda: landing.append_event_texts(
            _add_ingestion_metadata(events_df, poll, run_time),
            lake.landing,
            as_utc(run_time).date(),
        ),
        lambda: _log_rejects(rejected_pages_df, poll, lake, run_time),
    )


def _add_ingestion_metadata(
    events_df: DataFrame, poll: Poll, run_time: datetime
) -> DataFrame:
    """Add the requested video's ID, its title and the extraction time to each event's JSON."""
    enriched_json = set_json_fields(
        col("event"),
        target_media_id=col("media_id"),
        media_name=col("media_name"),
        extracted_at=lit(format_iso_timestamp(run_time)),
    )
    return titles.with_titles(
        events_df, titles.get_latest_titles(poll.media_replies)
    ).select(enriched_json.alias("event"))


def _log_rejects(
    rejected_pages_df: DataFrame, poll: Poll, lake: Lake, run_time: datetime
) -> None:
    """Append each rejected response, with its truncated body, to the lake's reject log."""
    failed_lookups_df = titles.get_failed_lookups(poll.tracked, poll.media_replies)
    rejects_df = rejected_pages_df.unionByName(failed_lookups_df)
    observation = Observation()
    log_entries_df = rejects_df.withColumn(
        "rejected_at", timestamp_literal(run_time)
    ).observe(observation, count("*").alias("count"))
    append_rows(log_entries_df, lake.rejected_replies)
    if observation.get["count"]:
        logger.warning(
            "%d bad replies logged in %s",
            observation.get["count"],
            lake.rejected_replies,
        )
