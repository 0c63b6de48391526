"""Test the API client and distributed polling with stub transports. All hosts and tokens are fake."""

import email.message
import io
import json
import urllib.error
import urllib.request
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.comparison import assert_rows
from tests.samples import at, make_df, make_page_body, text
from watchlake.jobs import ingest
from watchlake.operators import paging, titles
from watchlake.sources import api_client, landing, polling, state
from watchlake.sources.api_client import NO_REPLY, ApiClient, ApiResponse
from watchlake.sources.polling import poll_api, summarize_poll

JSON_CONTENT_TYPE = "application/json"


def make_client(transport, **options) -> ApiClient:
    urls = (
        "https://video.example/events",
        "https://video.example/medias/{media_id}.json",
    )
    return ApiClient(*urls, token="made-up-token", transport=transport, **options)


@pytest.fixture
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(api_client.time, "sleep", sleep_durations.append)
    return sleep_durations


def test_requests_include_token_version_timeout_and_url_encoded_ids():
    sent_requests = []
    client = make_client(
        lambda *request: sent_requests.append(request)
        or ApiResponse(200, JSON_CONTENT_TYPE, "[]"),
        timeout=7,
        version="v9",
    )
    list(client.page_tries("a&b", range(1, 5), 100))
    list(client.media_tries("a/b"))
    headers = {"Authorization": "Bearer made-up-token", "X-API-Version": "v9"}
    assert sent_requests == [
        ("https://video.example/events?media_id=a%26b&page=1&per_page=100", headers, 7),
        ("https://video.example/medias/a%2Fb.json", headers, 7),
    ]
    assert "made-up-token" not in repr(client)


def test_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        ApiClient(
            "video.example/events",
            "https://video.example/{media_id}",
            token="made-up-token",
        )


def test_transient_errors_are_retried_with_exponential_backoff(pauses):
    outcomes = [
        TimeoutError("slow"),
        ApiResponse(429, retry_after=600),
        ApiResponse(503),
        ApiResponse(200, "text/html", "<p>"),
    ]

    def transport(*request):
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    responses = list(make_client(transport, max_tries=9).media_tries("m1"))
    assert [response.status for response in responses] == [NO_REPLY, 429, 503, 200]
    assert 1 <= pauses[0] <= 1.5 and pauses[1] == 600 and 4 <= pauses[2] <= 6


@pytest.mark.parametrize("status, tries", [(404, 1), (401, 1), (503, 4)])
def test_stops_on_non_retryable_error_or_retry_limit(pauses, status, tries):
    assert (
        len(
            list(
                make_client(lambda *request: ApiResponse(status)).page_tries(
                    "m1", range(1, 9), 100
                )
            )
        )
        == tries
    )
    assert len(pauses) == tries - 1


@pytest.mark.parametrize("retry_after", ["12", "Thu, 01 Jan 1970 00:01:12 GMT"])
def test_http_errors_become_responses_and_token_is_not_forwarded_on_redirect(
    monkeypatch, retry_after
):
    def raise_http_error(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Authorization": "Bearer x"},
            3,
        )
        headers = email.message.Message()
        headers["Content-Type"], headers["Retry-After"] = JSON_CONTENT_TYPE, retry_after
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", headers, io.BytesIO(b"{}")
        )

    monkeypatch.setattr(api_client.time, "time", lambda: 60.0)
    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert api_client.http_get(
        "https://video.example", {"Authorization": "Bearer x"}, 3
    ) == ApiResponse(429, JSON_CONTENT_TYPE, "{}", 12)


@pytest.mark.parametrize("read_ahead", [False, True])
def test_poll_records_every_page_regardless_of_event_count(spark, tmp_path, read_ahead):
    event_counts = {"long": 2_137, "even": 200, "none": 0, "short": 5, "broken": 900}

    def transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if not query:
            return (
                ApiResponse(200, JSON_CONTENT_TYPE, '{"name": "Long"}')
                if "long" in url
                else ApiResponse(404)
            )
        page = int(query["page"])
        if query["media_id"] == "broken" and page == 4:
            return ApiResponse(500)
        return ApiResponse(
            200,
            JSON_CONTENT_TYPE,
            json.dumps(
                [{}] * min(event_counts[query["media_id"]] - (page - 1) * 100, 100)
            ),
        )

    tracked_df = make_df(
        spark, "tracked_media", [(media_id,) for media_id in [*event_counts, "long"]]
    )
    client = make_client(transport, backoff=0)
    poll = poll_api(
        tracked_df,
        client,
        str(tmp_path),
        connections=2,
        pages_per_range=2,
        read_ahead=read_ahead,
    )
    assert (poll.pages.count() > 22 + 3 + 1 + 1 + 7) == read_ahead

    assert_rows(
        paging.summarize_pagination(paging.paginate(poll.tracked, poll.pages)),
        [
            ("long", 22, "short", 2_137),
            ("even", 3, "empty", 200),
            ("none", 1, "empty", 0),
            ("short", 1, "short", 5),
            ("broken", 4, "bad", 300),
        ],
    )
    assert_rows(
        titles.get_tracked_titles(poll.tracked, poll.media_replies).where(
            "status = 200"
        ),
        [("long", 200, "Long")],
    )
    assert poll.pages.select("request_id").distinct().count() == poll.pages.count()
    failures_df = (
        summarize_poll(poll)
        .where("media_id = 'broken'")
        .select("endpoint", "failed_requests")
    )
    assert_rows(failures_df, [("events", 4), ("metadata", 1)])


def test_event_occurring_mid_run_is_ingested_by_next_run(spark, lake, failing):
    def run_ingest(started_at, event_count):
        response = ApiResponse(
            200, JSON_CONTENT_TYPE, make_page_body(event_count, first=at())
        )
        ingest.poll_and_ingest(
            make_df(spark, "tracked_media", [("m1",)]),
            make_client(lambda *_: response),
            lake,
            started_at,
            1,
        )

    # Events are one second apart. The first run starts at the first event and also fetches the second, but not the third.
    run_ingest(at(), event_count=2)
    with failing(landing, "append_event_texts"):
        run_ingest(at(60), event_count=3)
    assert state.read_checkpoint(spark, lake) == text(at())
    run_ingest(at(days=1), event_count=3)
    landed_df = landing.read_events(spark, lake.landing).selectExpr(
        "day(load_date)", "right(received_at, 3)"
    )
    assert_rows(landed_df, [(1, "00Z"), (2, "01Z"), (2, "02Z")])


def test_ingest_validates_responses_once_and_logs_every_failed_attempt(
    spark, lake, monkeypatch
):
    requested_urls = set()

    def transport(url, headers, timeout):
        is_first_attempt = url not in requested_urls
        requested_urls.add(url)
        if "/medias/" in url:
            return (
                ApiResponse(404, JSON_CONTENT_TYPE, "gone")
                if "cut" in url
                else ApiResponse(200, JSON_CONTENT_TYPE, '{"name": "Intro"}')
            )
        if "cut" in url:
            # Simulate a truncated response body.
            return ApiResponse(200, JSON_CONTENT_TYPE, "[" + "{}," * 100)
        return (
            ApiResponse(503)
            if is_first_attempt
            else ApiResponse(
                200, JSON_CONTENT_TYPE, '[{"received_at": "2024-01-01T00:00:00Z"}]'
            )
        )

    monkeypatch.setattr(
        paging, "judge_replies", validation_spy := Mock(wraps=paging.judge_replies)
    )
    tracked_df = make_df(spark, "tracked_media", [("healed",), ("healed",), ("cut",)])
    ingest.poll_and_ingest(
        tracked_df, make_client(transport, backoff=0), lake, at(60), 1
    )
    assert_rows(
        landing.read_events(spark, lake.landing).select(
            "target_media_id", "media_name"
        ),
        [("healed", "Intro")],
    )
    assert_rows(
        spark.read.parquet(lake.rejected_replies).selectExpr(
            "media_id", "page", "reason", "length(body_preview)"
        ),
        [
            ("healed", 1, "status", None),
            ("cut", 1, "body", 200),
            ("cut", None, "status", 4),
        ],
    )
    assert validation_spy.call_count == 1


def test_metadata_is_recorded_without_a_scratch_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        polling,
        "materialize_measured",
        materialize_spy := Mock(wraps=polling.materialize_measured),
    )
    response = ApiResponse(200, JSON_CONTENT_TYPE, "[]")
    tracked_df = make_df(spark, "tracked_media", [("m1",)])
    poll = poll_api(
        tracked_df, make_client(lambda *_: response), str(tmp_path), connections=1
    )
    assert poll.media_replies.first().request_id < poll.pages.first().request_id
    assert [
        row.page
        for call in materialize_spy.call_args_list
        for row in call.args[0].collect()
    ] == [1]
