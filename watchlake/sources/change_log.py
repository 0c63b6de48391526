"""A merge-on-read table that stores changes as appended rows.

Intended for tables such as visitors, where every load updates keys across the whole table. Each load
writes only its own rows. Once these delta rows outgrow the base data, both are compacted into one
row per key, which keeps write amplification low.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchlake.sources.files import StoragePath
from watchlake.sources.merge_target import ONLY_PARTITION, MergeTarget, check_mergeable
from watchlake.sources.tables import append_rows, read_or_empty

VERSION = "version"
MIN_COMPACTION_BYTES = 4 << 20

_SETTLED = f"{ONLY_PARTITION}=all"
_RECENT = f"{ONLY_PARTITION}=recent"


class ChangeLog:
    """A log of `schema` rows tagged with the `version` that wrote them. `combine` merges entries into table state."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.combine = combine
        self._schema = f"{schema}, {VERSION} bigint"
        self._folder = StoragePath(spark, path)

    def entries(self) -> DataFrame:
        """Return the unmerged entries, excluding replay duplicates and delta rows that are already compacted."""
        base_df = read_or_empty(self.spark, f"{self.path}/{_SETTLED}", self._schema)
        delta_df = read_or_empty(self.spark, f"{self.path}/{_RECENT}", self._schema)
        if base_row := base_df.select(VERSION).first():
            delta_df = delta_df.where(col(VERSION) > base_row[VERSION])
        return base_df.union(delta_df.distinct())

    def read(self) -> DataFrame:
        return self.combine(self.entries())

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the table with `df`."""
        MergeTarget(self.spark, self.path, self._schema).create(_with_version(df, -1))

    def begin(self, version: int | None = None) -> int:
        """Prepare to append `version` (a new one by default), compacting if needed, and return it.

        DataFrames read before this call may be stale.
        """
        check_mergeable(self.spark, self.path)
        table = MergeTarget(self.spark, self.path, self._schema)
        versions_dir = self._folder / "_versions"
        if version is None:
            version = len(versions_dir.names())
            (versions_dir / str(version)).touch()
        if self._size(_RECENT) > max(self._size(_SETTLED), MIN_COMPACTION_BYTES):
            prior_entries_df = self.entries().where(col(VERSION) < version)
            table.rewrite(
                _with_version(self.combine(prior_entries_df), version - 1),
                vacating=[_RECENT],
            )
        return version

    def add(self, df: DataFrame, version: int) -> None:
        """Append a version's rows, which must be distinct. Appending the same rows again does not affect reads."""
        append_rows(_with_version(df, version), f"{self.path}/{_RECENT}")

    def _size(self, partition: str) -> int:
        return (
            (self._folder / partition).size()
            if (self._folder / partition).exists()
            else 0
        )


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(VERSION, lit(version).cast("bigint"))
