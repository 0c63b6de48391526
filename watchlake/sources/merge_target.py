"""Crash-safe merges into a plain Parquet table.

A job that overwrites the partitions it reads loses data if it fails between deleting the old files
and moving in the new ones. Merged rows are therefore written to a staging directory first and then
copied over their partitions. A failure during staging leaves the table unchanged, and the next job to
open the table completes an interrupted copy. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from watchlake.sources.files import StoragePath
from watchlake.sources.tables import (
    cluster_for_write,
    empty_table,
    is_partitioned,
    read_or_empty,
    replace_partitions,
    write_table,
)

# Unpartitioned tables are stored in a single partition under this column. Spark stages a partition's new
# files before swapping them in, whereas it leaves an unpartitioned table empty during an overwrite.
ONLY_PARTITION = "part"


def check_mergeable(spark: SparkSession, path: str) -> None:
    """Raise ValueError if `path` contains an unpartitioned table, since adding partitions would hide its rows."""
    if StoragePath(spark, path).holds("*.parquet"):
        raise ValueError(
            f"{path} holds a rebuilt table, which is not laid out for merges; they need a new folder"
        )


class MergeTarget:
    """A Parquet table that merges overwrite by partition, or in full if `partition_by` is empty.

    Opening the table recovers any interrupted merge. The `derived` columns are computed from the others
    at write time, so they are neither shuffled nor staged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by) or [ONLY_PARTITION]
        self._is_whole = not partition_by
        self._derived = dict(derived or {})
        self._carried = [
            name for name in self.schema.names if name not in self._derived
        ]
        self._staged = StoragePath(spark, f"{self.path}/_staged")
        self._applied = StoragePath(spark, f"{self.path}/_applied")
        for name in self._staged.names():
            staging_dir = self._staged / name
            if (staging_dir / "ready").exists() and not (
                staging_dir / "recovered"
            ).exists():
                self._publish(
                    read_or_empty(spark, str(staging_dir / "rows"), self.schema),
                    staging_dir,
                )
                (staging_dir / "recovered").touch()

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the rewrite for `change_id` has completed, so a replayed batch can be skipped."""
        return (self._applied / change_id).exists()

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the table with `df`, which must not read from this table."""
        write_table(self._as_stored(self._laid_out(df)), self.path, self.partition_by)

    def rewrite(
        self,
        df: DataFrame,
        change_id: str | None = None,
        vacating: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, or the whole table if unpartitioned. `df` may read from this table.

        Non-idempotent changes require a `change_id`. The partition directories in `vacating` are
        truncated in the same commit; all other partitions absent from `df` are left unchanged.
        """
        check_mergeable(self.spark, self.path)
        if change_id is None and not is_partitioned(self.spark, self.path):
            # There is no existing data to lose, so skip staging and write the first and largest load only once.
            replace_partitions(
                self._as_stored(self._laid_out(df)), self.path, self.partition_by
            )
            return
        staging_dir = self._staged.new_child("merge")
        staged_df = write_table(self._laid_out(df), str(staging_dir / "rows"))
        for partition in vacating:
            (staging_dir / "vacates" / partition).touch()
        if change_id is not None:
            (staging_dir / "applies" / change_id).touch()
        ready_marker = staging_dir / "ready"
        ready_marker.touch()
        self._publish(staged_df, staging_dir)
        # Delete the marker first so a partially deleted staging directory is never mistaken for a complete one.
        ready_marker.remove()
        staging_dir.remove()

    def _publish(self, staged_df: DataFrame, staging_dir: StoragePath) -> None:
        replace_partitions(self._as_stored(staged_df), self.path, self.partition_by)
        for partition in (staging_dir / "vacates").names():
            write_table(
                empty_table(self.spark, self.schema).drop(*self.partition_by),
                f"{self.path}/{partition}",
            )
        for change_id in (staging_dir / "applies").names():
            (self._applied / change_id).touch()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(*self._carried)
        return df if self._is_whole else cluster_for_write(df, *self.partition_by)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(self._derived).select(*self.schema.names)
        return df.withColumn(ONLY_PARTITION, lit("all")) if self._is_whole else df
