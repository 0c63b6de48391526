"""DataFrame utilities that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StringType

from watchlake.functions.times import parse_instant


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, such as a parse, while blocking predicate pushdown on it.

    Catalyst inlines a projected expression into each filter that it pushes down. It cannot do so
    with a generator's output, so this column is computed once per row.
    """
    return df.withColumn(name, explode(array(expr)))


def with_timestamp(
    df: DataFrame, column: str = "date", name: str | None = None
) -> DataFrame:
    """Normalize a string or timestamp `column` to a timestamp, either in place or as `name`."""
    if isinstance(df.schema[column].dataType, StringType):
        return with_column_no_pushdown(df, name or column, parse_instant(col(column)))
    return df.withColumn(name, col(column)) if name else df


def dated(df: DataFrame, column: str = "date", name: str | None = None) -> DataFrame:
    """Apply `with_timestamp` and drop rows whose timestamp is null or unparseable."""
    return filter_not_null(with_timestamp(df, column, name), name or column)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    suffix: str = "",
) -> DataFrame:
    """Join `df` to `lookup_df` using null-safe equality. `lookup_df` must have at most one row per key.

    Conflicting column names in `lookup_df` get `suffix`. No join strategy is forced: Spark broadcasts
    `lookup_df` if it is small enough, and otherwise splits skewed partitions. Skew handling requires
    a shuffle directly below both sides of the join, which a null-safe key guarantees even when
    `lookup_df` has just been grouped by the same key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_keys = {key: f"_other_{key}" for key in keys}
    conflict_renames = {
        name: name + suffix for name in set(lookup_df.columns) & set(df.columns)
    }
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(conflict_renames | lookup_keys),
        join_conditions,
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, lookup_key) for key, lookup_key in lookup_keys.items()}
        )
    return joined.drop(*lookup_keys.values())


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key. Nulls rank lowest.

    The remaining columns break ties, so the result is deterministic across retries and repartitioning.
    Partial aggregation removes duplicates before the shuffle, even for heavily skewed keys.
    """
    value_columns = [name for name in df.columns if name not in keys]
    order_names = [item for item in order_by if isinstance(item, str)]
    order_columns = [
        item if isinstance(item, str) else item.alias(f"_by_{index}")
        for index, item in enumerate(order_by)
    ]
    max_row = F.max(
        struct(
            *order_columns, *(name for name in value_columns if name not in order_names)
        )
    )
    # This is a sort aggregate. A leading hash gives distinct sort prefixes to groups that share their first key.
    hash_prefix = [F.hash(*keys).alias("_hash")] if len(keys) > 1 else []
    return (
        df.groupBy(*hash_prefix, *keys)
        .agg(max_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def build_date_spine(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum of `date_column`, inclusive."""
    bounds = df.agg(F.min(date_column).alias("first"), F.max(date_column).alias("last"))
    offsets = bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    return offsets.select(date_add("first", "offset").alias(date_column))


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` consecutive ranges of a date or integer column. Nulls go in the first batch."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        return [df]
    batches, value = [], col(column)
    for batch_number in range(1, num_batches):
        upper_bound = min_value + (max_value - min_value) * batch_number // num_batches
        batches.append(df.where(value.isNull() | (value <= upper_bound)))
        df = df.where(value > upper_bound)
    return [*batches, df]
