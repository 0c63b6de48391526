"""An event table that supports upserts at a cost proportional to the size of the load.

Rows are partitioned by `day` and by a hash `bucket` of their key. New keys are appended and duplicates
are skipped, so only partitions with updated rows are rewritten. Merges are idempotent, so rerunning
one also repairs a partial append.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from watchlake.operators.frames import lookup_join
from watchlake.scratch import materialize_measured
from watchlake.sources.catalog import literal
from watchlake.sources.files import StoragePath
from watchlake.sources.merge_target import MergeTarget, check_mergeable
from watchlake.sources.tables import Day, append_rows, read_partitions

CORES_PER_BUCKET = 4
# Maximum number of matched key hashes (eight bytes each) to broadcast.
FEW_REPEATS = 2_000_000

# Collect days as strings, because a placeholder timestamp can fall outside Python's date range.
_DAY_TEXT = "coalesce(string(day), '')"
_PARTITION_TEXT = f"concat({_DAY_TEXT}, '/', string(bucket))"


class MergeResult(NamedTuple):
    """The post-merge `rows` for a load's keys, flagged with `is_new`, and the `days` they belong to."""

    rows: DataFrame
    days: list[Day]


class KeyedTable(MergeTarget):
    """A table with one row per `key`. All versions of a row must have the same `day`.

    The first merge fixes the number of `buckets`, which by default scales with the cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, bucket int", ["day", "bucket"], derived
        )
        self.key = list(key)
        self._layout = StoragePath(spark, f"{self.path}/_buckets")
        default_buckets = buckets or max(
            1, spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
        )
        self.buckets = int(min(self._layout.names(), default=default_buckets))

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the partitions for `days` without listing files in other partitions."""
        return read_partitions(self.spark, self.path, self.schema, "day", days)

    def create(self, df: DataFrame) -> None:
        super().create(self._bucketed(df))
        (self._layout / str(self.buckets)).touch()

    def merge(
        self,
        source_df: DataFrame,
        update_cols: Sequence[str],
        should_update: Callable[[Column, Column], Column] = operator.ne,
    ) -> MergeResult:
        """Upsert `source_df`: insert new keys, and set `update_cols` on matches where `should_update(source, target)`.

        Source and target are first joined on key hashes. If few match, only rows with those hashes
        are shuffled for comparison by key; otherwise all rows are.
        """
        check_mergeable(self.spark, self.path)
        if not self._layout.exists() and StoragePath(self.spark, self.path).holds(
            "day=*"
        ):
            raise ValueError(
                f"{self.path} has no key buckets; merges need a new folder"
            )
        (self._layout / str(self.buckets)).touch()
        source_df = self._bucketed(source_df.drop(*self._derived))
        source_df, source_stats = materialize_measured(
            source_df, "load", days=collect_set(expr(_DAY_TEXT)), count=count("*")
        )
        days = [day or None for day in sorted(source_stats["days"])]

        target_df = self.read_days(days)
        key_hash = xxhash64(*self.key)
        matched_hashes_df = source_df.select(key_hash.alias("_hash")).join(
            target_df.select(key_hash.alias("_hash")), "_hash", "semi"
        )
        matched_hashes_df, match_stats = materialize_measured(
            matched_hashes_df, "repeats", count=count("*")
        )

        def split_by_hash_match(df: DataFrame) -> list[DataFrame]:
            """Split `df` into rows whose key may be in both source and target, and unmatched rows."""
            if not match_stats["count"]:
                return [df.limit(0), df]
            if match_stats["count"] > FEW_REPEATS:
                return [df, df.limit(0)]
            return [
                df.join(broadcast(matched_hashes_df), key_hash == col("_hash"), how)
                for how in ("semi", "anti")
            ]

        value_cols = [name for name in self._carried if name not in self.key]
        (source_candidates_df, unmatched_df), (target_candidates_df, _) = (
            split_by_hash_match(source_df),
            split_by_hash_match(target_df),
        )
        joined_df = lookup_join(
            source_candidates_df,
            target_candidates_df.select(*self.key, struct(*value_cols).alias("stored")),
            self.key,
        )
        target_row = col("stored")
        is_new = col("stored").isNull()
        target_values = struct(*(target_row[name].alias(name) for name in update_cols))
        is_revised = ~is_new & should_update(struct(*update_cols), target_values)
        merged_cols = {
            name: when(
                is_new | is_revised & lit(name in update_cols), col(name)
            ).otherwise(target_row[name])
            for name in value_cols
        }
        compared_df = joined_df.withColumns(
            {**merged_cols, "is_new": is_new, "is_revised": is_revised}
        ).drop("stored")
        revised_partitions = collect_set(when(col("is_revised"), expr(_PARTITION_TEXT)))
        compared_df, change_stats = materialize_measured(
            compared_df,
            "compared",
            partitions=revised_partitions,
            new=count_if("is_new"),
        )
        merged_df = compared_df.drop("is_revised").unionByName(
            unmatched_df.withColumn("is_new", lit(True))
        )

        in_revised_partition = expr(
            f"{_PARTITION_TEXT} IN ({', '.join(map(literal, ['', *change_stats['partitions']]))})"
        )
        if change_stats["partitions"]:
            existing_df = self.read_days(
                {
                    partition.split("/")[0] or None
                    for partition in change_stats["partitions"]
                }
            ).where(in_revised_partition)
            candidates_df, unchanged_df = split_by_hash_match(
                existing_df.select(*self._carried)
            )
            retained_df = unchanged_df.union(
                lookup_join(
                    candidates_df,
                    compared_df.where(in_revised_partition).select(*self.key),
                    self.key,
                    "left_anti",
                )
            )
            self.rewrite(
                retained_df.union(
                    merged_df.where(in_revised_partition).select(*retained_df.columns)
                )
            )
        if change_stats["new"] or source_stats["count"] > match_stats["count"]:
            inserts_df = self._laid_out(
                merged_df.where(col("is_new") & ~in_revised_partition)
            )
            append_rows(self._as_stored(inserts_df), self.path, self.partition_by)
        return MergeResult(merged_df.drop("bucket").withColumns(self._derived), days)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(*self.key), lit(self.buckets)).cast("int")
        )
