"""DuckDB SQL for the expected results of the bronze, silver and gold build queries."""

from watchlake.plans.ingestion_sql import API_INGEST
from watchlake.plans.sql_fragments import (
    EVENT_VERSIONS,
    DEDUPLICATED_EVENTS,
    FILE_EVENTS,
    IS_LATEST_VERSION,
    VALIDATED_FILES,
    LANDED_FIELDS,
    PLAYS_WITH_TIMESTAMP,
    select_event_fields,
    to_finite_number,
    instant,
)

_MEASURES = (
    "1::BIGINT AS play_count, 1.0::DOUBLE AS play_rate, 45::BIGINT AS total_watch_time"
)


def _conformed_columns_sql(window_spec: str) -> str:
    """Build the silver select list for `event`, with defaults for fields missing from every event in the window."""

    def field_or_default(field: str, default: str) -> str:
        return f"""(CASE WHEN bool_or(json_exists(event, '$.{field}')) OVER ({window_spec})
                    THEN json_extract_string(event, '$.{field}') ELSE '{default}' END)"""

    return f"""
        {field_or_default('target_media_id', 'unknown_media')} AS media_id,
        {field_or_default('media_name', 'Unknown Title')} AS title,
        {field_or_default('visitor_key', 'anonymous_visitor')} AS visitor_id,
        {field_or_default('ip', '127.0.0.1')} AS ip_address,
        {field_or_default('country', 'US')} AS country,
        {field_or_default('received_at', '2024-05-11T00:00:00Z')} AS captured_timestamp,
        {to_finite_number(field_or_default('percent_viewed', '100'))} AS watched_percent"""


def _describe_table_sql(table: str, source: str, **column_types: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
                   count(*) AS row_count, count({column}) AS filled FROM {source}"""
        for column, data_type in column_types.items()
    )


DAILY_RUN = f"""
SELECT CAST({instant('received_at')} AS DATE) AS day, count(*) AS plays,
       count(DISTINCT visitor_key) AS unique_visitors, count(DISTINCT target_media_id) AS active_videos
FROM (SELECT target_media_id, visitor_key, received_at FROM landing_events
      UNION SELECT target_media_id, visitor_key, received_at FROM ({API_INGEST}))
WHERE day IS NOT NULL GROUP BY day
"""

MEDALLION_REFRESH = f"""
SELECT media_id, visitor_id, {instant('captured_timestamp')} AS date, {_MEASURES}, watched_percent
FROM (SELECT {_conformed_columns_sql('')}, {select_event_fields('extracted_at')} FROM {FILE_EVENTS})
QUALIFY {IS_LATEST_VERSION}
"""

BRONZE_LOAD = f"""
SELECT {LANDED_FIELDS}, {select_event_fields('visitor_id', 'embed_url')},
       json_extract_string(event, '$.device.platform') AS device_platform, TIMESTAMP '2024-05-11' AS bronze_ingested_at
FROM {FILE_EVENTS}
"""

QUARANTINE_CORRUPT = rf"""
SELECT file_path,
       CASE WHEN events IS NOT NULL THEN 'valid' WHEN regexp_matches(content, '\S') THEN 'corrupt'
            ELSE 'blank' END AS verdict,
       coalesce(len(events), 0) AS events
FROM {VALIDATED_FILES}
"""

DEFAULT_MISSING_COLUMNS = f"SELECT load_date, {_conformed_columns_sql('PARTITION BY load_date')} FROM {FILE_EVENTS}"

SILVER_REFRESH = f"""
SELECT media_id, title, visitor_id, ip_address, country, captured_timestamp, watched_percent, surrogate_key,
       TIMESTAMP '2024-05-01 03:00:00' AS silver_processed_at
FROM {DEDUPLICATED_EVENTS}
"""

DIM_MEDIA_BUILD = f"""
SELECT media_id, title, 'On-Site Embedded Channel' AS channel, event_time AS created_at
FROM {EVENT_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY event_time NULLS LAST, title DESC NULLS LAST) = 1
"""

DIM_VISITOR_BUILD = f"""
SELECT visitor_id, ip_address, country
FROM {EVENT_VERSIONS}
QUALIFY row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY event_time DESC NULLS LAST, ip_address DESC NULLS LAST, country DESC NULLS LAST) = 1
"""

FACT_ENGAGEMENT_BUILD = f"SELECT media_id, visitor_id, event_time AS date, {_MEASURES}, watched_percent FROM {DEDUPLICATED_EVENTS}"

MASK_IP = r"""
SELECT visitor_id,
       CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
             AND list_max(TRY_CAST(string_split(ip_address, '.') AS INTEGER[])) <= 255
            THEN regexp_replace(ip_address, '[0-9]+$', '0') END AS ip_address,
       country
FROM stored_visitors
"""

REGISTER_GOLD_TABLES = " UNION ALL ".join(
    [
        _describe_table_sql(
            "dim_media",
            f"(SELECT * REPLACE ({instant('created_at')} AS created_at) FROM stored_media)",
            media_id="string",
            title="string",
            channel="string",
            created_at="timestamp",
        ),
        _describe_table_sql(
            "dim_visitor",
            "stored_visitors",
            visitor_id="string",
            ip_address="string",
            country="string",
        ),
        _describe_table_sql(
            "fact_media_engagement",
            PLAYS_WITH_TIMESTAMP,
            media_id="string",
            visitor_id="string",
            date="timestamp",
            play_count="bigint",
            play_rate="double",
            total_watch_time="bigint",
            watched_percent="double",
        ),
    ]
)

GOLD_SWITCHOVER = f"""
SELECT 'during' AS stage, (SELECT count(*) FROM stored_media) AS media_rows,
       (SELECT count(*) FROM stored_visitors) AS visitor_rows, count(*) AS fact_rows,
       count(*) FILTER (WHERE NOT EXISTS (FROM stored_media m WHERE m.media_id IS NOT DISTINCT FROM p.media_id)
           OR NOT EXISTS (FROM stored_visitors v WHERE v.visitor_id IS NOT DISTINCT FROM p.visitor_id)) AS orphan_plays,
       min(date) AS min_date, max(date) AS max_date
FROM {PLAYS_WITH_TIMESTAMP} p
UNION ALL
SELECT unnest(['after', 'empty']), count(DISTINCT [media_id]), count(DISTINCT [visitor_id]), count(*), 0,
       min(event_time), max(event_time)
FROM {DEDUPLICATED_EVENTS}
UNION ALL
SELECT 'emptied', 0, 0, 0, 0, NULL, NULL
"""

OUTDATED_PLAY_RECOVERY = f"""
WITH landed AS (
    SELECT {LANDED_FIELDS}, {select_event_fields('visitor_id', 'percent_watched')},
           (json_exists(event, '$.visitor_id') OR json_exists(event, '$.percent_watched'))
               AND coalesce(visitor_key, received_at, json_extract_string(event, '$.percent_viewed')) IS NULL AS old
    FROM {FILE_EVENTS}
), migrated AS (
    SELECT target_media_id AS media_id, if(old, visitor_id, visitor_key) AS visitor_id,
           if(old, created_at, received_at) AS captured_timestamp, media_name AS title, ip AS ip_address, country,
           if(old, {to_finite_number('percent_watched')}, percent_viewed) AS watched_percent, extracted_at, old
    FROM landed
)
SELECT * EXCLUDE (extracted_at, old) FROM migrated
QUALIFY {IS_LATEST_VERSION} AND bool_and(old) OVER (PARTITION BY media_id, visitor_id, captured_timestamp)
"""
