"""A small dataset sampled from edge-case values so that ties, nulls and boundary values often occur together.

All data is synthetic, including the malformed files and API responses.
"""

from __future__ import annotations

import json
import random
from datetime import date, timezone

from tests.samples import RUN_TIME, at, landed, replies, text
from watchlake.schemas import WRAPPER_FIELD

MEDIA_IDS = [
    "m1",
    "M1",
    "m1 ",
    "",
    "m2",
    "m3",
    "m4",
    "m5",
    "\uff5e",
    "\U0001f600",
    "#m",
    "\ufeffm",
    "\x00m",
]
VISITOR_IDS = [
    None,
    "",
    "v1",
    "V1",
    "v2",
    "v3",
    "v4",
    "v5",
    "pending",
    "a||b",
    "\u00e9",
    "e\u0301",
]
VISITOR_IDS += ["v\x00a", "v\x00b", "null"]
TITLES = [
    None,
    "",
    "Welcome Tour",
    " Welcome Tour",
    "Unknown Title",
    "All videos",
    'a "b", c\\',
    "x\r\ny",
    "\rz\n",
]
TITLES += ["a\x00b", "\x00", "\t", "NaN"]
COUNTRIES = [None, "", "US", "US", "us", " US", "DE", "DE\n", "All countries"]
IP_ADDRESSES = [
    None,
    "",
    "192.0.2.1",
    "192.0.2.01",
    "192.0.2.256",
    " 192.0.2.1",
    "192.0.2.1\n",
    "2001:db8::1",
]
PERCENT_STRINGS = [
    None,
    "",
    "0",
    "-0",
    "5",
    "5.0",
    "100",
    "100.5",
    "-3",
    "1e1",
    "NaN",
    "inf",
    "1e999",
    "87%",
    "12,5",
]
PERCENTS = [
    None,
    float("nan"),
    0.0,
    4.999,
    5.0,
    50.0,
    95.0,
    100.0,
    100.001,
    -0.5,
    -0.0,
    float("inf"),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "pending",
        "2024",
        "2024-02-30T00:00:00Z",
        "1970-01-01T00:00:00Z",
        "0001-01-01T00:00:00Z",
    ),
    *(
        "2024-02-29T23:59:59.999999Z",
        "2024-02-29T19:00:00-05:00",
        "2024-03-01T00:00:00Z",
        "2024-03-01T00:30:00",
    ),
    *(
        "2024-02-01T05:29:59+05:30",
        "2024-02-01T00:00:00Z",
        "2024-03-10T09:45:00Z",
        "2024-03-10T10:15:00Z",
    ),
    *(
        "2024-03-10T10:45:00.000001Z",
        "2024-03-20T12:00:00Z",
        "2024-04-24T00:00:00Z",
        "2024-04-24T00:00:00.5Z",
    ),
    *("2024-04-24T01:00:00+05:30", "2024-04-25T00:00:00Z"),
]
URLS = [
    None,
    "",
    "no address",
    "https://Shop.example/a?b=c",
    "http://ann@shop.example:80",
    "https://blog.example",
]
MALFORMED_DOCUMENTS = [
    "",
    " \n",
    "<html>",
    "[",
    '[{"ip": "x"},',
    "{}",
    '{"ip": "x"}',
    "[1]",
    "[] []",
    "[{}, []]",
    "null",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_api_event(**extra_fields) -> dict:
        fields = {
            "visitor_key": choice(VISITOR_IDS),
            "ip": choice(IP_ADDRESSES),
            "country": choice(COUNTRIES),
            "received_at": choice(TIMESTAMP_STRINGS),
            "created_at": choice(TIMESTAMP_STRINGS),
            "percent_viewed": choice([*PERCENT_STRINGS, 12, 12.5, True, [1]]),
            "device": choice([None, {}, {"platform": "tv", "new": [1]}]),
            **extra_fields,
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def make_response_body() -> str | None:
        if rng.random() < 0.2:
            return choice([None, *MALFORMED_DOCUMENTS])
        return json.dumps(
            [make_api_event() for _ in range(choice([0, 3, 99, 100, 100, 100, 101]))]
        )

    def make_file_content() -> str:
        events = [
            make_api_event(target_media_id=choice(MEDIA_IDS), media_name=choice(TITLES))
            for _ in range(choice([0, 1, 1, 4]))
        ]
        return json.dumps(
            choice([events, events, {"page": 1, WRAPPER_FIELD: events}]), indent=2
        )

    def make_landing_event() -> dict:
        extra_fields = {
            "media_name": choice(TITLES),
            "ip": choice(IP_ADDRESSES),
            "country": choice(COUNTRIES),
        }
        extra_fields |= {
            "created_at": choice(TIMESTAMP_STRINGS),
            "extracted_at": text(at(days=rng.randrange(3))),
        }
        extra_fields |= {
            "embed_url": choice(URLS),
            "device": choice([None, {"platform": None}, {"platform": "tv"}]),
        }
        return landed(
            choice(MEDIA_IDS),
            choice(VISITOR_IDS),
            choice(TIMESTAMP_STRINGS),
            choice(PERCENT_STRINGS),
            choice([1, 15, 16, 30]),
            **extra_fields,
        )

    statuses = [200] * 9 + [500]
    content_types = ["application/json"] * 12 + ["Application/JSON", None]
    pages = [
        (
            choice(MEDIA_IDS),
            choice([0, 1, 1, 2, 2, 3, 5]),
            make_response_body(),
            choice(statuses),
            choice(content_types),
        )
        for _ in range(60)
    ]
    media_bodies = [
        json.dumps({"name": name, "folder": {"name": "x"}})
        for name in [*TITLES, 7, {"a": "b"}]
    ]
    file_contents = (
        [make_file_content() for _ in range(12)]
        + MALFORMED_DOCUMENTS
        + [json.dumps({WRAPPER_FIELD: "[]"})]
    )
    play_times = [
        timestamp
        for timestamp in TIMESTAMP_STRINGS
        if not (timestamp or "").startswith(("1970", "0001"))
    ]
    play_keys = dict.fromkeys(
        (choice([None, *MEDIA_IDS]), choice(VISITOR_IDS), choice(play_times))
        for _ in range(250)
    )
    dates = [None, date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1)]
    return {
        "landing_events": [make_landing_event() for _ in range(900)],
        "landing_files": [
            (
                f"load_date={choice(['2024-04-30', '2024-05-02', '2024-05-03', '2024-05-11'])}/{file_name}",
                RUN_TIME,
                content,
            )
            for page_number, content in enumerate(file_contents)
            for file_name in [
                choice(["m", "_m", "m+ %41", "m:\u00e9", "[m]"])
                + f"_events_page_{page_number}.json"
            ]
        ],
        "tracked_media": [
            (media_id,) for media_id in [*MEDIA_IDS[1:], "m2", "unknown"]
        ],
        "api_pages": replies(*pages),
        "media_replies": [
            (
                i,
                choice(MEDIA_IDS),
                choice(statuses),
                choice([*media_bodies, None, "<html>"]),
            )
            for i in range(20)
        ],
        "ingest_marks": [
            (
                choice(MEDIA_IDS),
                choice([None, at(60, 114).replace(tzinfo=timezone.utc), RUN_TIME]),
            )
            for _ in range(10)
        ],
        "stored_plays": [
            (*key, choice([0, 1, 1, 1, 3]), 0.5, 9, choice(PERCENTS))
            for key in play_keys
        ],
        "stored_media": [
            (media_id, choice(TITLES), "Web", choice(TIMESTAMP_STRINGS))
            for media_id in [None, *MEDIA_IDS[2:], "unplayed"]
        ]
        + [("m1", "Welcome Tour", "Web", None)],
        "stored_visitors": [
            (visitor_id, choice(IP_ADDRESSES), choice(COUNTRIES))
            for visitor_id in [*VISITOR_IDS[:-2], "absent"]
        ],
        "saved_selections": [
            (
                i,
                choice(dates),
                choice(dates),
                choice([None, *TITLES]),
                choice([None, *COUNTRIES]),
            )
            for i in range(60)
        ],
    }
