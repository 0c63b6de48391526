"""Poll the API from executors and persist every response.

Requests are the only step that cannot be recomputed, so responses are persisted immediately and all
downstream steps read the stored copy. The same code therefore ingests both live and recorded polls.
"""

from __future__ import annotations

import itertools
import time
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    unix_seconds,
)

from watchlake.schemas import PAGE_SIZE
from watchlake.scratch import materialize_measured, working_tables
from watchlake.sources import api_client
from watchlake.sources.api_client import ApiClient
from watchlake.sources.files import StoragePath
from watchlake.sources.tables import append_rows, dataset_path, read_dataset_table

cloudpickle.register_pickle_by_value(api_client)

CONNECTIONS = 8
PAGES_PER_RANGE = 32
# Factor by which the last page number grows from one wave of requests to the next.
WAVE_GROWTH = 4

_TRIES = "media_id string, page int, status int, content_type string, body string, fetched_at timestamp, is_full boolean"
# The low bits of a request ID increase in attempt order within a wave; the higher bits hold the wave number.
_WAVE_ID_BITS = 56
_REPLIES_PER_BATCH = 256
_STARTED = "_started"
_METADATA_PAGE = 0


@dataclass(frozen=True)
class Poll:
    """The tracked videos and the recorded responses from the metadata and events endpoints."""

    tracked: DataFrame
    media_replies: DataFrame
    pages: DataFrame


def read_poll(spark: SparkSession, folder: str) -> Poll:
    """Read a recorded poll from a dataset directory."""
    return Poll(
        *(
            read_dataset_table(spark, folder, name)
            for name in ("tracked_media", "media_replies", "api_pages")
        )
    )


def read_poll_start_time(spark: SparkSession, folder: str) -> datetime:
    """Return the poll's start time, falling back to the first response time for polls recorded by other tools."""
    start_markers = (StoragePath(spark, folder) / _STARTED).names()
    [seconds] = (
        start_markers[:1]
        or read_poll(spark, folder).pages.agg(F.min(unix_seconds("fetched_at"))).first()
    )
    if seconds is None:
        raise ValueError(f"{folder} does not tell when its poll began")
    return datetime.fromtimestamp(int(seconds), timezone.utc)


@working_tables()
def poll_api(
    tracked: DataFrame,
    client: ApiClient,
    folder: str,
    connections: int = CONNECTIONS,
    pages_per_range: int = PAGES_PER_RANGE,
    read_ahead: bool = False,
) -> Poll:
    """Fetch each tracked video's metadata and event pages, and write them to a new dataset in `folder`.

    At most `connections` requests run concurrently. Page counts are not known in advance, so pages
    are fetched in waves: a video whose pages were all full is included in the next, larger wave.
    With `read_ahead`, each wave is split into page ranges that are fetched in parallel. This speeds up
    high-volume videos at the cost of one extra request for each range past the last page.
    """
    spark = tracked.sparkSession
    (StoragePath(spark, folder) / _STARTED / str(int(time.time()))).touch()
    tracked.select("media_id").distinct().write.parquet(
        dataset_path(folder, "tracked_media")
    )
    pending = read_dataset_table(spark, folder, "tracked_media")

    def fetch_wave(
        wave: int, videos: DataFrame, start_pages: Column, range_size: int = 1
    ) -> DataFrame:
        page_ranges = videos.select(
            "media_id", start_pages.alias("first_page")
        ).repartition(connections)
        request_id = (monotonically_increasing_id() + (wave << _WAVE_ID_BITS)).alias(
            "request_id"
        )
        return _fetch(page_ranges, client, range_size).select(request_id, "*")

    # No later wave depends on the metadata, so it does not need to be materialized.
    metadata = fetch_wave(0, pending, lit(_METADATA_PAGE)).select(
        "request_id", "media_id", "status", "body"
    )
    append_rows(metadata, dataset_path(folder, "media_replies"))
    wave, first_page, last_page = 1, 1, pages_per_range
    while True:
        range_size = pages_per_range if read_ahead else last_page - first_page + 1
        start_pages = explode(
            sequence(lit(first_page), lit(last_page), lit(range_size))
        )
        attempts, metrics = materialize_measured(
            fetch_wave(wave, pending, start_pages, range_size),
            "poll-wave",
            reached_end=bool_or(col("is_full") & (col("page") == last_page)),
        )
        append_rows(attempts.drop("is_full"), dataset_path(folder, "api_pages"))
        if not metrics["reached_end"]:
            return read_poll(spark, folder)
        pending = (
            attempts.where("is_full")
            .groupBy("media_id")
            .count()
            .where(col("count") > last_page - first_page)
        )
        wave, first_page, last_page = wave + 1, last_page + 1, last_page * WAVE_GROWTH


def get_final_responses(poll: Poll) -> DataFrame:
    """Return the attempt count and final response for each requested page, with metadata as page 0."""
    by_page = (
        _union_responses(poll)
        .fillna({"page": 0})
        .groupBy("endpoint", "media_id", "page")
    )
    last_response = max_by(
        struct("status", "content_type", "body"), "request_id"
    ).alias("last")
    return (
        by_page.agg(count("*").cast("int").alias("tries"), last_response)
        .select("*", "last.*")
        .drop("last")
    )


def summarize_poll(poll: Poll) -> DataFrame:
    """Aggregate request counts, failure counts and response bytes per video and endpoint."""
    return (
        _union_responses(poll)
        .groupBy("media_id", "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(col("status") != 200).alias("failed_requests"),
            F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
        )
    )


def _union_responses(poll: Poll) -> DataFrame:
    metadata = poll.media_replies.withColumn("endpoint", lit("metadata"))
    return poll.pages.withColumn("endpoint", lit("events")).unionByName(
        metadata, allowMissingColumns=True
    )


def _fetch(
    page_ranges: DataFrame, client: ApiClient, pages_per_range: int
) -> DataFrame:
    """Fetch each (`media_id`, `first_page`) range and return one row per request attempt.

    A `first_page` of `_METADATA_PAGE` requests the metadata, which is returned with a null page.
    """

    def to_record(media_id, page, response, is_full):
        return (
            media_id,
            page,
            response.status,
            response.content_type,
            response.body,
            datetime.now(timezone.utc),
            is_full,
        )

    def fetch_range(media_id, first_page):
        if first_page == _METADATA_PAGE:
            for response in client.media_tries(media_id):
                yield to_record(media_id, None, response, False)
        else:
            for attempt in client.page_tries(
                media_id, range(first_page, first_page + pages_per_range), PAGE_SIZE
            ):
                yield to_record(media_id, *attempt)

    def fetch_partition(batches):
        records = (
            record
            for batch in batches
            for row in batch.itertuples(index=False)
            for record in fetch_range(*row)
        )
        while chunk := list(itertools.islice(records, _REPLIES_PER_BATCH)):
            yield pd.DataFrame(chunk, dtype=object)

    return page_ranges.mapInPandas(fetch_partition, _TRIES)
