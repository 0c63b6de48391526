"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchlake.sources.tables import append_rows


def replay(
    batches: Iterable[DataFrame],
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each batch to `input_dir` and run the streaming job to process it.

    `start_query` receives `input_dir` as a stream with the batch's schema. The job stops after each
    batch and resumes from its checkpoint for the next, as a scheduled job would.
    """
    for batch in batches:
        append_rows(batch, input_dir)
        start_query(
            batch.sparkSession.readStream.schema(batch.schema).parquet(input_dir)
        ).awaitTermination()
