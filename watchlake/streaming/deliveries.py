"""Deduplicate streaming rows across micro-batches.

Duplicates can arrive weeks late and some events have no parseable timestamp, so there is no watermark:
the state store keeps one entry per key. In exchange, a batch never rescans history and its cost is
proportional to its own size. An aggregation is used instead of `dropDuplicates` because partial
aggregation combines duplicates before the shuffle, which prevents skew from heavily duplicated keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a `batch_time` column that is constant within a micro-batch and stable across replays."""
    return stream.withColumn("batch_time", unix_millis(current_timestamp()))


def is_new() -> Column:
    """Return an aggregate expression that flags keys first seen in this batch. Requires `with_batch_time`."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def deduplicate_keys(keys: DataFrame) -> DataFrame:
    """Emit each distinct row of `keys` once, in the batch where it first appears. Requires update output mode."""
    return (
        with_batch_time(keys)
        .groupBy(*keys.columns)
        .agg(is_new())
        .where("is_new")
        .drop("is_new")
    )
