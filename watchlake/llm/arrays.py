"""Array column expressions that remain efficient when a row holds a very large array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    get,
    least,
    lit,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly or inside lambdas."""
    return transform(F.array(value), lambda x: func(x))[0]


def slice_array(values: Column, start: Column, length: Column) -> Column:
    """Return up to `length` elements from index `start`, which must exist. Unlike `slice`, this never copies the rest."""
    return transform(
        sequence(start, least(start + length, size(values)) - 1),
        lambda index: values[index],
    )


def element_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes (Hillis-Steele). 0 must be the identity of `combine`."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, index: combine(x, element_or_zero(acc, index - offset))
        )

    offsets = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return bind_once(
        values,
        lambda array: aggregate(
            F.filter(offsets, lambda n: n < size(array)), array, scan_step
        ),
    )
