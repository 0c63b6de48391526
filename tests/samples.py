"""Builders for small test inputs. All IDs, addresses and payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.operators.star import StarSchema
from watchlake.schemas import DATASET_TABLES
from watchlake.sources.polling import Poll

RUN_TIME = datetime(2024, 5, 1, 3, tzinfo=timezone.utc)

# Sentinel timestamps sent by clients. In UTC, two of them fall outside the range of Python's datetime.
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "0001-01-01T00:00:00+01:00",
    "1582-10-10T00:00Z",
    "9999-12-31T23:59:59-05:00",
]


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a naive UTC datetime at the given offset from Monday, 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=days, minutes=minutes)


def text(timestamp: datetime | str | None) -> str | None:
    return timestamp.isoformat() + "Z" if isinstance(timestamp, datetime) else timestamp


def _to_arrow_table(schema: str, rows) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or the name of a dataset table."""
    return spark.createDataFrame(
        _to_arrow_table(DATASET_TABLES.get(schema, schema), rows)
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write all dataset tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in DATASET_TABLES.items():
        pyarrow.parquet.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(base_dir: str, contents: dict[str, object]) -> None:
    for name, content in contents.items():
        path = Path(base_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content, indent=4),
            encoding="utf-8",
        )


def make_play(media, visitor, when=at(), percent=50.0, count=1) -> tuple:
    return media, visitor, text(when), count, 1.0, 45, percent


def event(media="m1", visitor="v1", when=at(), percent="50", **fields) -> dict:
    """Build a raw event as stored in a landing zone file."""
    return {
        "target_media_id": media,
        "media_name": "Intro",
        "visitor_key": visitor,
        "ip": "192.0.2.1",
        "country": "US",
        "received_at": text(when),
        "percent_viewed": percent,
        "extracted_at": "2024-04-01T02:00:00Z",
        **fields,
    }


def landed(media="m1", visitor="v1", when=at(), percent="50", load=1, **fields) -> dict:
    """Build a `landing_events` row loaded on day `load` of April 2024."""
    load_metadata = {
        "load_date": date(2024, 4, load),
        "extracted_at": f"2024-04-{load:02}T02:00:00Z",
    }
    return event(media, visitor, when, percent, **{**load_metadata, **fields})


def make_page_body(count: int, first: datetime = at(days=116)) -> str:
    timestamps = (text(first + timedelta(seconds=i)) for i in range(count))
    return json.dumps(
        [
            {"visitor_key": "v1", "received_at": ts, "percent_viewed": 12.5}
            for ts in timestamps
        ]
    )


def replies(*pages) -> list[dict]:
    """Build `api_pages` rows from (media, page, body[, status[, content type]]) tuples, in request order."""

    def make_response(
        media, page, body, status=200, content_type="application/json; charset=utf-8"
    ):
        return {
            "media_id": media,
            "page": page,
            "body": body,
            "status": status,
            "content_type": content_type,
        }

    return [
        {"request_id": i, "fetched_at": RUN_TIME, **make_response(*page)}
        for i, page in enumerate(pages)
    ]


def poll(spark, tracked_media, pages, media_responses=()) -> Poll:
    return Poll(
        make_df(spark, "tracked_media", [(media,) for media in tracked_media]),
        make_df(
            spark,
            "media_replies",
            [(i, *response) for i, response in enumerate(media_responses)],
        ),
        make_df(spark, "api_pages", replies(*pages)),
    )


def star(spark, plays, titles=(), countries=()) -> StarSchema:
    return StarSchema(
        make_df(spark, "stored_plays", plays),
        make_df(
            spark,
            "stored_media",
            [(media, title, "Web", None) for media, title in dict(titles).items()],
        ),
        make_df(
            spark,
            "stored_visitors",
            [(key, "192.0.2.1", country) for key, country in dict(countries).items()],
        ),
    )
