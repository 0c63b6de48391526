"""Cleaning rules for individual event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    nanvl,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null on overflow or invalid input such as `NaN`, `87%` or `12,5`."""
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(number, lit(None).cast("double"))


def is_valid_percent(number: Column) -> Column:
    """Check whether a number is between 0 and 100, inclusive. Return false for NaN and null for null."""
    return number.between(0, 100)


def surrogate_key(*key_columns: Column | str) -> Column:
    """Return the MD5 hex digest of the non-null key values joined by `||`.

    Because nulls are skipped, `(a, null, b)` and `(a, b, null)` collide. The surrogate key is only for
    downstream consumers; events are identified by the natural key columns.
    """
    return md5(concat_ws("||", *key_columns))


def masked_address(address: Column) -> Column:
    """Zero the last octet of an IPv4 address. Return null for other input to avoid leaking unmasked values."""
    return when(
        address.rlike(_IPV4_PATTERN),
        concat(substring_index(address, ".", 3), lit(".0")),
    )


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return coalesce(count, lit(0).cast("long"))
