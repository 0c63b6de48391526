"""Spark session configuration.

Results never depend on these settings, so any session can be passed to the library. They
only improve performance on large and skewed data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Use a shuffled hash join, which avoids sorting, when every partition of one side is under this size at runtime.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# The default INT96 encoding has no statistics, which prevents date filters from skipping row groups.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

RECOMMENDED_SETTINGS = {
    **HASH_JOIN_SETTINGS,
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE compares this to runtime sizes, so it can be higher than the threshold for estimated sizes.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Above 2,000 reducers Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Merges and streams reuse their plans in every batch, and together they exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "watchlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit parallel file listing to one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed for `total_size` at `max_per_task` each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a copy of the session with `settings` as defaults, for work that outlives a `with` block."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**settings, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # Spark rejects application-level settings, which cannot be changed per session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so straggler tasks don't leave cores idle, and return all results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
