"""Helpers for starting checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from threading import Thread
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchlake.scratch import materialize, working_tables
from watchlake.session import default_settings, is_local

logger = logging.getLogger(__name__)

Trigger = Mapping[str, Any] | None
BatchHandler = Callable[[DataFrame, int], None]

_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_checkpointed_writer(
    stream: DataFrame, checkpoint: str, trigger: Trigger = None
) -> DataStreamWriter:
    """Build a writer that resumes from `checkpoint`. The default trigger, `availableNow`, stops once caught up."""
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )


def start_stream(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that calls `handler(batch, batch_id)` per micro-batch. A restart may replay the last batch."""
    writer = (
        build_checkpointed_writer(stream, checkpoint, trigger)
        .outputMode("update")
        .foreachBatch(handler)
    )
    with default_settings(
        stream.sparkSession, _state_store_settings(stream.sparkSession)
    ):
        return writer.start()


def run_periodically(
    callback: Callable[[], None],
    query: StreamingQuery,
    trigger: Trigger,
    spark: SparkSession,
) -> None:
    """Run `callback` in a background thread at the trigger interval until the query terminates.

    Runs at most once per second, and only for `processingTime` triggers.
    """
    if not (interval := (trigger or {}).get("processingTime")):
        return
    seconds = max(
        1,
        spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        ).intervalMs()
        // 1000,
    )

    def run_until_terminated() -> None:
        # Safe to suppress: a query failure is still raised to any caller awaiting the query.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(seconds):
                try:
                    callback()
                except Exception:
                    logger.exception(
                        "a step beside stream %s failed; it is tried again in %d s",
                        query.id,
                        seconds,
                    )

    Thread(target=run_until_terminated, daemon=True).start()


def with_materialized_batch(handler: BatchHandler, spark: SparkSession) -> BatchHandler:
    """Wrap `handler` so that each micro-batch is first materialized to a working table in `spark`.

    The handler can then reuse the batch without repeating the stream's parsing and state updates,
    and can use adaptive query execution, which is disabled in stateful streams.
    """

    def handle_materialized(batch: DataFrame, batch_id: int) -> None:
        with working_tables():
            handler(materialize(batch, "batch", spark), batch_id)

    return handle_materialized


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for an on-disk RocksDB state store.

    Changelog checkpointing uploads only each batch's changes. Row counting is disabled to save a lookup per write.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
