"""Extract events from recorded responses of the events endpoint.

A response is a row of (`request_id`, `media_id`, `page`, `status`, `content_type`, `body`). A client
would read each video's pages sequentially. Here pagination is expressed as two aggregations, so a
video with many pages is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    json_tuple,
    lit,
    max_by,
    posexplode,
    struct,
    substring,
    transform,
    when,
)

from watchlake.functions.json_text import parse_object_array, build_string_struct_type
from watchlake.functions.values import finite_number, zero_if_null
from watchlake.operators.frames import (
    lookup_join,
    filter_not_null,
    with_column_no_pushdown,
)
from watchlake.schemas import API_EVENT_FIELDS, PAGE_SIZE
from watchlake.scratch import materialize

PREVIEW_LENGTH = 200

# Maps a timestamp string to the sort key used by an incremental filter.
RecencyKeyFn = Callable[[Column], Column]

_API_EVENT = build_string_struct_type(API_EVENT_FIELDS)
_REJECT_COLUMNS = ("request_id", "media_id", "page", "status", "reason", "body_preview")


def judge_replies(replies: DataFrame) -> DataFrame:
    """Validate each response, adding its parsed `events` if valid or the first failure `reason` otherwise."""
    header_error = when(~col("status").eqNullSafe(200), "status").when(
        ~col("content_type").contains("application/json").eqNullSafe(True),
        "content_type",
    )
    parsed = with_column_no_pushdown(
        replies,
        "events",
        when(header_error.isNull(), parse_object_array(col("body"), _API_EVENT)),
    )
    return parsed.withColumn(
        "reason", header_error.when(col("events").isNull(), "body")
    )


def filter_accepted(judged: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return judged.where(col("reason").isNull()).drop("reason")


def filter_rejected(judged: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with a body preview for logging."""
    return (
        _with_body_preview(judged)
        .where(col("reason").isNotNull())
        .select(*_REJECT_COLUMNS)
    )


def split_responses(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (accepted, rejected). Each response appears in exactly one output."""
    validated = judge_replies(replies)
    return filter_accepted(validated), filter_rejected(validated)


def explode_response_events(
    accepted_responses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode accepted responses to one row per event, with `columns`, a 1-based `event_no` and the declared fields."""
    events = accepted_responses.select(
        *columns, posexplode("events").alias("event_no", "event")
    )
    return (
        events.select("*", "event.*")
        .drop("event")
        .withColumns(
            {
                "event_no": col("event_no") + 1,
                "percent_viewed": finite_number(col("percent_viewed")),
            }
        )
    )


def materialize_validated_pages(
    tracked: DataFrame,
    replies: DataFrame,
    page_size: int = PAGE_SIZE,
    recency: RecencyKeyFn | None = None,
) -> DataFrame:
    """Materialize one narrow row per page so that `paginate` and `bad_tries` can share a single parse.

    Each row collects all failed attempts for its page, so this suits live polling, where the client limits retries.
    """
    return materialize(
        _get_latest_attempts(tracked, replies, page_size, recency), "pages"
    )


def bad_tries(judged: DataFrame) -> DataFrame:
    """Return every failed attempt from `materialize_validated_pages`, even if a retry succeeded.

    The output schema matches `filter_rejected`.
    """
    return filter_rejected(
        judged.select("media_id", col("page").cast("int"), inline("bad_tries"))
    )


def paginate(
    tracked: DataFrame,
    replies: DataFrame,
    page_size: int = PAGE_SIZE,
    recency: RecencyKeyFn | None = None,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Return each tracked video's pages from 1 up to and including the first that is not full.

    Each row describes a page's latest attempt: its `request_id`, `event_count`, `outcome` and any
    error details. If `recency` is given, `newest` is the timestamp string that ranks highest by it.
    Bodies are parsed in the scan stage and are not shuffled. To avoid parsing them again, pass the
    result of `materialize_validated_pages` for the same arguments as `judged`.
    """
    if judged is None:
        judged = materialize(
            _get_latest_attempts(tracked, replies, page_size, recency).drop(
                "bad_tries"
            ),
            "pages",
        )
    pages = judged.withColumn("outcome", _page_outcome(page_size))
    stop_pages = pages.groupBy("media_id").agg(
        F.min(when(col("outcome") != "full", col("page"))).alias("stop_page"),
        bool_or("starts_walk").alias("tracked"),
    )
    pages_in_range = lookup_join(
        pages, stop_pages.where("tracked"), "media_id", "inner"
    ).where(col("page") <= col("stop_page"))
    visited_pages = pages_in_range.withColumn("page", col("page").cast("int"))
    return materialize(
        visited_pages.select(*_REJECT_COLUMNS, "event_count", "outcome", "newest"),
        "walk",
    )


def summarize_pagination(visited_pages: DataFrame) -> DataFrame:
    """Return the last page, stop reason and number of events read for each video."""
    return visited_pages.groupBy("media_id").agg(
        F.max("page").alias("stop_page"),
        max_by("outcome", "page").alias("stop_reason"),
        zero_if_null(F.sum("event_count")).alias("events_read"),
    )


def get_paginated_events(visited_pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the declared fields of every event on the visited pages."""
    parsed = with_column_no_pushdown(
        _filter_paginated_responses(visited_pages, replies),
        "events",
        from_json("body", f"array<{_API_EVENT}>"),
    )
    return explode_response_events(parsed, "media_id", "page")


def get_new_events_json(
    visited_pages: DataFrame,
    replies: DataFrame,
    filter_new: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return events on the visited pages that pass `filter_new`, with the full JSON string in `event`.

    The API returns the full history on every poll, so a page is only parsed again if its `newest` event is new.
    """
    new_pages = filter_new(
        visited_pages.withColumns(
            {"received_at": col("newest"), "created_at": col("newest")}
        )
    )
    event = explode(from_json("body", "array<string>")).alias("event")
    timestamps = json_tuple("event", "received_at", "created_at").alias(
        "received_at", "created_at"
    )
    return filter_new(
        _filter_paginated_responses(new_pages, replies)
        .select("media_id", event)
        .select("*", timestamps)
    )


def get_pagination_rejects(visited_pages: DataFrame) -> DataFrame:
    """Return the rejected responses that stopped pagination, with the same schema as `filter_rejected`."""
    return visited_pages.where(col("outcome") == "bad").select(*_REJECT_COLUMNS)


def _get_latest_attempts(
    tracked: DataFrame, replies: DataFrame, page_size: int, recency: RecencyKeyFn | None
) -> DataFrame:
    """Return the latest attempt and the failed attempts (`bad_tries`) for each page that pagination could reach.

    Placeholder rows are added for page 1 of each tracked video and for the page after each full page.
    Their `request_id` stays null unless an actual attempt exists for that page.
    """
    page = col("page").cast("long")
    event_count = array_size("events")
    page_stats = (
        event_count.alias("event_count"),
        _latest_event_text(recency).alias("newest"),
    )
    attempt = struct("request_id", "status", "reason", "body_preview", *page_stats)
    current_and_next_page = array(
        struct(page.alias("page"), attempt.alias("reply")),
        struct(
            when(event_count >= page_size, page + 1).alias("page"),
            lit(None).alias("reply"),
        ),
    )
    attempts = _with_body_preview(judge_replies(replies.where(page >= 1))).select(
        "media_id", inline(current_and_next_page)
    )
    first_pages = tracked.select(
        "media_id", lit(1).alias("page"), lit(True).alias("starts_walk")
    )
    error_details = struct(
        "reply.request_id",
        "reply.status",
        "reply.reason",
        col("reply.body_preview").alias("body"),
    )
    return (
        filter_not_null(attempts, "page")
        .unionByName(first_pages, allowMissingColumns=True)
        .groupBy("media_id", "page")
        .agg(
            F.max("reply").alias("latest"),
            bool_or("starts_walk").alias("starts_walk"),
            collect_list(when(col("reply.reason").isNotNull(), error_details)).alias(
                "bad_tries"
            ),
        )
        .select("media_id", "page", "starts_walk", "latest.*", "bad_tries")
    )


def _latest_event_text(recency: RecencyKeyFn | None) -> Column:
    def build_sort_key(event: Column) -> Column:
        time_text = coalesce(event["received_at"], event["created_at"])
        return when(
            time_text.isNotNull(),
            struct(recency(time_text).alias("rank"), time_text.alias("text")),
        )

    return (
        array_max(transform("events", build_sort_key))["text"]
        if recency
        else lit(None).cast("string")
    )


def _page_outcome(page_size: int) -> Column:
    event_count = col("event_count")
    return (
        when(col("request_id").isNull(), "missing")
        .when(event_count.isNull(), "bad")
        .when(event_count == 0, "empty")
        .when(event_count < page_size, "short")
        .otherwise("full")
    )


def _filter_paginated_responses(
    visited_pages: DataFrame, replies: DataFrame
) -> DataFrame:
    return replies.join(
        visited_pages.where(col("event_count") > 0).select("request_id"),
        "request_id",
        "left_semi",
    )


def _with_body_preview(judged: DataFrame) -> DataFrame:
    preview = when(col("reason").isNotNull(), substring("body", 1, PREVIEW_LENGTH))
    return judged.withColumn("body_preview", preview)
