"""Join helpers that broadcast based on measured size and avoid skew from hot keys."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from watchlake.scratch import materialize, materialize_measured

# Sizes are measured on JSON-serialized rows, which approximates the size of the join's hash table.
BROADCAST_BYTES = 32 << 20
SLICE_BYTES = 512 << 20
SALTS = 4096


def document_key() -> Column:
    """Return a join key that identifies documents even with null or duplicate IDs. The struct makes it null-safe."""
    # Cast to the type the key has when read back, so that a join can reuse an existing shuffle on it.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(table: DataFrame, label: str) -> DataFrame:
    """Materialize `table` and add a broadcast hint if its size is at most `BROADCAST_BYTES`."""
    table, size_bytes = _materialize_with_size(table, label)
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def salted_left_join(
    df: DataFrame, table: DataFrame, keys: list[str], label: str
) -> DataFrame:
    """Left-join a narrow, possibly skewed `df` to a lookup `table` with one row per key.

    A small table is broadcast. Otherwise each key's rows are distributed across `SALTS` salt buckets,
    and the lookup row is replicated only to the buckets that actually occur for its key.
    """
    table, size_bytes = _materialize_with_size(table, label)
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(table), keys, "left")
    salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(SALTS)))
    replicated = salted.select(*keys, "salt").distinct().join(table, keys)
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def broadcast_join_in_slices(
    df: DataFrame, table: DataFrame, keys: list[str], label: str, how: str = "inner"
) -> DataFrame:
    """Join without shuffling `df` by broadcasting `table` in slices of about `SLICE_BYTES`.

    `df` is scanned once per slice, so use this when the size of `table` does not scale with `df`.
    """
    table, size_bytes = _materialize_with_size(table, label)
    if size_bytes <= SLICE_BYTES:
        return df.join(broadcast(table), keys, how)
    n_slices = math.ceil(size_bytes / SLICE_BYTES)
    predicates = [
        pmod(xxhash64(*keys), lit(n_slices)) == index for index in range(n_slices)
    ]
    joined = (
        df.where(predicate).join(broadcast(table.where(predicate)), keys, how)
        for predicate in predicates
    )
    return reduce(DataFrame.union, (materialize(part, label) for part in joined))


def _materialize_with_size(table: DataFrame, label: str) -> tuple[DataFrame, int]:
    size_expr = F.sum(octet_length(to_json(struct(*table.columns))))
    table, metrics = materialize_measured(table, label, size=size_expr)
    return table, metrics["size"] or 0
