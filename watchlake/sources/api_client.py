"""HTTP client for the video platform's events and metadata endpoints.

This module is pickled by value and runs on executors, so it uses only the standard library.
"""

from __future__ import annotations

import email.utils
import http.client
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

# Status recorded for an attempt that received no HTTP response, such as a timeout.
NO_REPLY = 0
# Caps client-side backoff only; a server's Retry-After delay is honored in full.
MAX_BACKOFF_SECONDS = 120.0


@dataclass(frozen=True)
class ApiResponse:
    """The response to one request. `retry_after` is the server's Retry-After delay in seconds."""

    status: int
    content_type: str | None = None
    body: str | None = None
    retry_after: float | None = None

    @cached_property
    def event_count(self) -> int:
        """The number of events, or 0 unless the response is successful and a valid JSON array of objects."""
        if self.status != 200 or "application/json" not in (self.content_type or ""):
            return 0
        try:
            # `int` rejects NaN and Infinity, which are not valid JSON.
            events = json.loads(self.body or "", parse_constant=int)
        except (ValueError, RecursionError):
            return 0
        return (
            len(events)
            if isinstance(events, list)
            and all(isinstance(event, dict) for event in events)
            else 0
        )

    @property
    def worth_retrying(self) -> bool:
        """Whether the failure may be transient: no response, throttling or a server error."""
        return self.status in (NO_REPLY, 429) or 500 <= self.status <= 599


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a GET request. Headers are not forwarded on redirects because they contain the token."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return ApiResponse(
            status=response.status,
            content_type=response.headers.get("Content-Type"),
            body=response.read().decode("utf-8", errors="replace"),
            retry_after=_parse_retry_after(
                response.headers.get("Retry-After", "").strip()
            ),
        )


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header, either seconds or an HTTP date, into a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    retry_at = email.utils.parsedate_tz(retry_after)
    return retry_at and max(0.0, email.utils.mktime_tz(retry_at) - time.time())


@dataclass(frozen=True)
class ApiClient:
    """API client with retries. `media_url` contains a `{media_id}` placeholder; `transport` sends one request."""

    events_url: str
    media_url: str
    token: str = field(repr=False)
    version: str = "2026-07"
    version_header: str = "X-API-Version"
    timeout: float = 30.0
    max_tries: int = 4
    backoff: float = 1.0
    transport: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get

    def __post_init__(self) -> None:
        for url in (self.events_url, self.media_url):
            if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
                raise ValueError(f"not an HTTP address: {url}")

    def media_tries(self, media_id: str) -> Iterator[ApiResponse]:
        """Request a video's metadata, yielding the response to each attempt."""
        return self._tries(
            self.media_url.format(media_id=urllib.parse.quote(media_id, safe=""))
        )

    def page_tries(
        self, media_id: str, pages: range, page_size: int
    ) -> Iterator[tuple[int, ApiResponse, bool]]:
        """Yield (page, response, is_full_page) for each attempt, stopping after the first page that is not full."""
        separator = "&" if "?" in self.events_url else "?"
        for page in pages:
            query = urllib.parse.urlencode(
                {"media_id": media_id, "page": page, "per_page": page_size}
            )
            is_full_page = False
            for response in self._tries(self.events_url + separator + query):
                is_full_page = response.event_count >= page_size
                yield page, response, is_full_page
            if not is_full_page:
                return

    def _tries(self, url: str) -> Iterator[ApiResponse]:
        headers = {
            "Authorization": f"Bearer {self.token}",
            self.version_header: self.version,
        }
        for attempt in range(1, self.max_tries + 1):
            try:
                response = self.transport(url, headers, self.timeout)
            except (OSError, http.client.HTTPException) as error:
                response = ApiResponse(
                    NO_REPLY, body=f"{type(error).__name__}: {error}"
                )
            yield response
            if not response.worth_retrying or attempt == self.max_tries:
                return
            # Add jitter so throttled executors don't all retry at once.
            backoff = min(
                self.backoff * 2 ** (attempt - 1) * random.uniform(1, 1.5),
                MAX_BACKOFF_SECONDS,
            )
            time.sleep(response.retry_after or backoff)
