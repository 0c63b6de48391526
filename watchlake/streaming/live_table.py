"""Gold tables maintained incrementally by streams.

The stream computes each micro-batch's changes, which are then merged into the stored table. Merges are
tracked by batch ID, so a batch replayed after a restart is not counted twice. A table is therefore
coupled to its stream's checkpoint: to rebuild from scratch, reset both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchlake.lake import Lake
from watchlake.sources.change_log import ChangeLog
from watchlake.sources.merge_target import MergeTarget
from watchlake.sources.tables import read_or_empty
from watchlake.streaming.runner import Trigger, with_materialized_batch, start_stream


@dataclass(frozen=True)
class LiveTable:
    """A small gold table rewritten by a stream, with public `columns` and internal `upkeep` columns."""

    name: str
    columns: str
    upkeep: tuple[str, ...] = ()

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Read the table as of the stream's last completed batch."""
        return read_or_empty(spark, lake.gold_table(self.name), self.columns)

    def maintain(
        self,
        stream: DataFrame,
        merge_batch: Callable[[MergeTarget, DataFrame, int], None],
        lake: Lake,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Start a query that calls `merge_batch(target, batch, batch_id)` for each batch not yet applied."""
        spark = stream.sparkSession
        schema = ", ".join([self.columns, *self.upkeep])

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            target = MergeTarget(spark, lake.gold_table(self.name), schema)
            if not target.has_applied(str(batch_id)):
                merge_batch(target, batch, batch_id)

        return start_stream(
            stream,
            with_materialized_batch(apply_batch, spark),
            lake.stream_state(self.name),
            trigger,
        )


@dataclass(frozen=True)
class LiveLog:
    """A gold table that grows with event volume. Each batch appends partial aggregates, which `combine` merges."""

    name: str
    columns: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Read the table as of the stream's last completed batch."""
        return self._log(spark, lake).read()

    def maintain(
        self,
        stream: DataFrame,
        summarize_batch: Callable[[DataFrame], DataFrame],
        lake: Lake,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Append `summarize_batch(batch)` for each batch. Existing data is only read or rewritten for compaction."""
        change_log = self._log(stream.sparkSession, lake)

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            change_log.add(summarize_batch(batch), change_log.begin(batch_id))

        return start_stream(
            stream,
            with_materialized_batch(append_batch, change_log.spark),
            lake.stream_state(self.name),
            trigger,
        )

    def _log(self, spark: SparkSession, lake: Lake) -> ChangeLog:
        return ChangeLog(spark, lake.gold_table(self.name), self.columns, self.combine)
