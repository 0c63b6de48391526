"""Ranks, row numbers and running totals that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, spark_partition_id

from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import lookup_join
from watchlake.scratch import materialize


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark also applies the rank limit before the shuffle, so each task sends at most `n`
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of the integer `amount`, ordered by `order_by`, for each `within` group.

    `within` should have low cardinality. Rows are split into range partitions of similar size, which are
    summed in parallel and offset by the totals of the preceding partitions. Range boundaries are sampled,
    so the partitioned data is materialized to keep them consistent across both reads.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    keys = [*within, "_range"]
    # One row per shuffle partition and group.
    partition_totals = partitioned.groupBy(*keys).agg(F.sum(amount).alias("total"))
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_totals.select(
        *keys, zero_if_null(F.sum("total").over(offset_window)).alias("_offset")
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_offset") + F.sum(amount).over(running_window)
    return lookup_join(partitioned, broadcast(offsets), keys).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by` and partitioned by the low-cardinality `within` columns."""
    return with_running_total(df, lit(1), order_by, output_col, within)


def rank_by_total(df: DataFrame, total_col: str, output_col: str) -> DataFrame:
    """Rank rows by an integer total in descending order; ties share a rank.

    Only the distinct totals are sorted. Their cardinality is low, since k distinct totals sum to
    at least k * (k - 1) / 2: a trillion plays yield fewer than 1.5 million distinct totals.
    """
    df = materialize(df, "totals")
    window = Window.orderBy(desc(total_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        df.groupBy(total_col)
        .count()
        .select(
            total_col, (zero_if_null(F.sum("count").over(window)) + 1).alias(output_col)
        )
    )
    return lookup_join(df, ranks, total_col)
