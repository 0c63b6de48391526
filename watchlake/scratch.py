"""Temporary tables on the cluster's shared storage.

Intermediate results are written under `spark.checkpoint.dir` rather than cached on executors, so
losing an executor causes a task retry instead of a job failure.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchlake.session import is_local
from watchlake.sources.files import OwnedPath, StoragePath

_scoped_temp_paths: ContextVar[list[OwnedPath]] = ContextVar("working tables")
_table_paths: WeakKeyDictionary[DataFrame, OwnedPath] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Local sessions default to a temporary one, deleted at exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="watchlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return str(_new_path(spark, label))


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a temporary table and read it back, using `spark` if given or else the original session.

    This truncates lineage and ensures that all downstream steps see the same rows. Unlike an RDD
    checkpoint, the written table supports column pruning and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = _new_path(spark, label)
    _scoped_temp_paths.get([]).append(path)
    rows.write.parquet(str(path))
    table = spark.read.schema(rows.schema).parquet(str(path))
    _table_paths[table] = path
    return table


def materialize_measured(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate aggregate `measures` over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return materialize(observed, label), observation.get


def materialize_result(build_result: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the output of `build_result`, and drop the intermediate temporary tables it created."""
    with working_tables():
        result = materialize(build_result(), label)
        _scoped_temp_paths.get().remove(_table_paths[result])
    _scoped_temp_paths.get([]).append(_table_paths[result])
    return result


def drop_temp_tables(*tables: DataFrame) -> None:
    """Drop tables returned by `materialize`. Call this only when nothing will read them again."""
    for table in tables:
        _table_paths.pop(table).remove()


@contextmanager
def working_tables() -> Iterator[None]:
    """Drop the tables materialized in this scope on exit. Usable as a context manager or decorator.

    Tables materialized outside such a scope are retained, because a lazy result may still read them.
    """
    temp_paths: list[OwnedPath] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            path.remove()


def _new_path(spark: SparkSession, label: str) -> OwnedPath:
    return StoragePath(spark, get_scratch_dir(spark)).new_child(label)
