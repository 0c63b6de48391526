"""Helpers for timestamps, UTC dates and time buckets, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# The common format, with seconds and a time zone, which Spark can cast directly.
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# Any ISO 8601 calendar date or date-time. Groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_8601_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, honoring offsets and defaulting to UTC. Return null if invalid.

    A plain cast accepts values such as `2024` or `10:30` and uses the session time zone when the
    string has none. Short forms are therefore normalized to the full format before casting.
    """
    expanded = regexp_replace(text, _ISO_8601_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0UTC$8")
    normalized = regexp_replace(expanded, r"(?<=[T:])(?=[:.])", "00")
    valid_text = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_8601_PATTERN), normalized
    )
    return valid_text.try_cast("timestamp")


def to_time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return a timestamp's bucket index since the epoch, with `bucket_size` truncated to whole seconds."""
    return floor(unix_seconds(timestamp) / int(bucket_size.total_seconds()))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_time_bucket(timestamp, timedelta(days=1)).cast("int"))


def extract_load_date(file_path: Column | str) -> Column:
    """Extract the date from a path's `load_date=` partition directory, or return null if there is none."""
    return regexp_extract(
        file_path, r"(?:^|/)load_date=(\d{4}-\d\d-\d\d)/", 1
    ).try_cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def format_iso_timestamp(dt: datetime) -> str:
    """Format a datetime as an ISO 8601 UTC string ending in `Z`."""
    return as_utc(dt).isoformat().replace("+00:00", "Z")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a literal timestamp column."""
    return lit(format_iso_timestamp(dt)).cast("timestamp")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_literal(datetime.combine(day, time.min))


def end_of_day(day: date) -> Column:
    """Return the timestamp of the last microsecond of a UTC day."""
    return timestamp_literal(datetime.combine(day, time.max))
