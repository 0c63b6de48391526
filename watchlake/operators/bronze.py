"""Transforming raw landing documents into bronze rows.

Bronze has a fixed schema, so the landing zone is read once without schema inference, and loads
with different fields can be read together. The fields that silver needs are string columns. All
others, including new ones, go into the `other_fields` map, with nested values serialized as JSON.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    explode,
    explode_outer,
    from_json,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType

from watchlake.functions.json_text import STRING_MAP_TYPE, parse_wrapped_object_array
from watchlake.functions.times import timestamp_literal, extract_load_date
from watchlake.operators.frames import with_column_no_pushdown
from watchlake.schemas import LANDED_FIELDS, LANDING_EVENTS, WRAPPER_FIELD

VALID = "valid"
BLANK = "blank"
CORRUPT = "corrupt"


def judge_documents(
    documents: DataFrame, wrapper_field: str = WRAPPER_FIELD
) -> DataFrame:
    """Parse and validate each (`file_path`, `content`) row, adding `load_date`, `verdict` and, if valid, `events`.

    No events are recovered from a truncated file. Only corrupt documents keep their `content`.
    """
    content = col("content")
    parsed = with_column_no_pushdown(
        documents,
        "events",
        parse_wrapped_object_array(content, wrapper_field, STRING_MAP_TYPE),
    )
    status = (
        when(col("events").isNotNull(), VALID)
        .when(content.rlike(r"\S"), CORRUPT)
        .otherwise(BLANK)
    )
    return parsed.select(
        "file_path",
        extract_load_date("file_path").alias("load_date"),
        status.alias("verdict"),
        "events",
        when(status == CORRUPT, content).alias("content"),
    )


def verdicts(parsed_documents: DataFrame) -> DataFrame:
    """Replace each parsed document's `events` array with its event count."""
    return parsed_documents.withColumn(
        "events", coalesce(array_size("events"), lit(0)).cast("long")
    )


def explode_document_events(parsed_documents: DataFrame) -> DataFrame:
    """Explode valid documents into one row per event, with the event in the `fields` map."""
    return parsed_documents.withColumn("fields", explode("events")).drop("events")


def explode_document_records(parsed_documents: DataFrame) -> DataFrame:
    """Return the rows of `explode_document_events`, plus one row with null `fields` per corrupt document."""
    records = parsed_documents.withColumn("fields", explode_outer("events")).drop(
        "events"
    )
    return records.where(col("fields").isNotNull() | col("content").isNotNull())


def to_bronze_rows(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Convert exploded document events or records to the bronze schema."""
    fields = col("fields")
    return records.select(
        *(fields[name].alias(name) for name in LANDED_FIELDS),
        map_filter(fields, lambda name, _: ~name.isin(*LANDED_FIELDS)).alias(
            "other_fields"
        ),
        col("content").alias("corrupt_content"),
        col("file_path").alias("source_file"),
        _ingested_at(run_time),
        "verdict",
        "load_date",
    )


def landed_to_bronze(landed: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Convert landed events that are already parsed into typed columns to bronze rows."""

    def serialize_field(field: StructField) -> Column:
        value = col(field.name)
        return (
            value.cast("string")
            if isinstance(field.dataType, AtomicType)
            else to_json(value)
        )

    other_schema = landed.drop("load_date", *LANDED_FIELDS).schema
    other_fields = map_from_arrays(
        lit(other_schema.names), array(*map(serialize_field, other_schema))
    ).cast(STRING_MAP_TYPE)
    return landed.select(
        *LANDED_FIELDS,
        other_fields.alias("other_fields"),
        _ingested_at(run_time),
        lit(VALID).alias("verdict"),
        "load_date",
    )


def bronze_to_landed(bronze: DataFrame, schema: str = LANDING_EVENTS) -> DataFrame:
    """Cast bronze events to `schema`, which may include any landed field; missing fields are null."""

    def parse_field(field: StructField) -> Column:
        value = (
            col(field.name)
            if field.name in bronze.columns
            else col("other_fields")[field.name]
        )
        is_atomic = isinstance(field.dataType, AtomicType)
        return (
            value.try_cast(field.dataType)
            if is_atomic
            else from_json(value, field.dataType)
        ).alias(field.name)

    return bronze.select(*map(parse_field, StructType.fromDDL(schema)))


def has_legacy_schema() -> Column:
    """Check whether a bronze event has a legacy field and all replacement fields are null."""
    has_legacy_field = arrays_overlap(
        map_keys("other_fields"), lit(["visitor_id", "percent_watched"])
    )
    return (
        has_legacy_field
        & coalesce("visitor_key", "received_at", "percent_viewed").isNull()
    )


def migrate_legacy_fields(events: DataFrame) -> DataFrame:
    """Populate the current columns from legacy fields for bronze events that use the legacy schema."""
    legacy_values = {
        "visitor_key": col("other_fields")["visitor_id"],
        "received_at": col("created_at"),
        "percent_viewed": col("other_fields")["percent_watched"],
    }
    migrated = {
        name: when(has_legacy_schema(), value).otherwise(col(name))
        for name, value in legacy_values.items()
    }
    return events.withColumns({**migrated, "was_outdated": has_legacy_schema()})


def summarize_loads(bronze: DataFrame) -> DataFrame:
    """Count rows, distinct videos and distinct visitors per load date."""
    return bronze.groupBy("load_date").agg(
        count("*").alias("events"),
        count_distinct("target_media_id").alias("videos"),
        count_distinct("visitor_key").alias("visitors"),
    )


def _ingested_at(run_time: datetime | None) -> Column:
    return (timestamp_literal(run_time) if run_time else current_timestamp()).alias(
        "bronze_ingested_at"
    )
