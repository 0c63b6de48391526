"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb

from watchlake.schemas import DATASET_TABLES
from watchlake.session import default_settings

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows_of(frame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps as naive UTC regardless of the system time zone."""
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in frame.toArrow().columns))
    ]


def _sort_key(row):
    non_floats = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], non_floats, floats


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(frame, expected) -> None:
    actual = sorted(rows_of(frame), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(frame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    with default_settings(
        frame.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return (
            frame._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for name in DATASET_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def assert_matches_sql(frame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    connection = connect(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert frame.dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert_rows(frame, connection.sql(query).fetchall())
