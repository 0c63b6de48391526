"""CSV exports in the dialect that spreadsheets expect (RFC 4180)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would escape quotes with backslashes, trim whitespace and drop microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers to a new directory. Nulls and empty strings become empty fields."""
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty fields as null and failing on malformed records."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
