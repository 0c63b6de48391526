"""Exact summation of doubles, allowing values to be retracted without rounding error.

Each double is encoded as a term: an integer `units` times 2 ** `scale`. Units of the same scale add exactly,
so a sum has one term per distinct scale: two or three for percentages, and at most a few hundred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, log2, struct, when

TERM_TYPE = "struct<scale: int, units: decimal(38, 0)>"

# Number of binary exponents that share a scale. With a 53-bit significand and one spare bit, units fit in a long.
_BAND_BITS = 8
_FRACTION_BITS = 54


def to_term(value: Column) -> Column:
    """Encode a finite double as a (scale, units) term. Zero and null have null units."""
    scale = (floor(log2(F.abs(value)) / _BAND_BITS) * _BAND_BITS - _FRACTION_BITS).cast(
        "int"
    )
    return struct(
        scale.alias("scale"),
        _scale_by_power_of_two(value, -scale)
        .cast("long")
        .cast("decimal(38, 0)")
        .alias("units"),
    )


def mean_of_terms(terms: Column, count: Column) -> Column:
    """Return the sum of an array of terms divided by `count`, or null if `count` is zero."""

    def add_term(acc: Column, term: Column) -> Column:
        return acc + _scale_by_power_of_two(
            term["units"].cast("double") / count, term["scale"]
        )

    return when(count > 0, aggregate(terms, lit(0.0), add_term))


def _scale_by_power_of_two(value: Column, scale: Column) -> Column:
    """Compute `value` * 2 ** `scale` in two steps, since the power alone may overflow or underflow a double."""
    sqrt_factor = F.pow(2.0, scale / 2)
    return value * sqrt_factor * sqrt_factor
