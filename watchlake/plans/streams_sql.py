"""DuckDB SQL for the expected final tables of the streaming queries, computed in batch over the full history."""

from watchlake.plans.sql_fragments import (
    API_FIELDS,
    AVG_WATCHED,
    DEDUPLICATED_EVENTS,
    FILE_EVENTS,
    VALIDATED_PAGES,
    LANDED_FIELDS,
    TITLES,
    UNIQUE_VISITORS,
)

BRONZE_APPEND_LINEAGE = (
    f"SELECT file_path AS source_file, load_date, {LANDED_FIELDS} FROM {FILE_EVENTS}"
)

STREAM_API_EVENTS = f"""
SELECT request_id, CAST(event_no AS INTEGER) AS event_no, media_id AS target_media_id,
       coalesce(looked_up, 'Unknown Title') AS media_name, {API_FIELDS},
       make_timestamp(epoch_us(fetched_at)) AS extracted_at
FROM (SELECT request_id, media_id, fetched_at, unnest(events) AS event, generate_subscripts(events, 1) AS event_no
      FROM {VALIDATED_PAGES})
LEFT JOIN {TITLES} USING (media_id)
"""

STREAM_DAILY_TREND = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS plays, {UNIQUE_VISITORS}
FROM {DEDUPLICATED_EVENTS} WHERE event_time IS NOT NULL GROUP BY day
"""

STREAM_VIDEO_PERFORMANCE = f"""
SELECT m.title, count(*) AS plays, {UNIQUE_VISITORS}, {AVG_WATCHED}
FROM {DEDUPLICATED_EVENTS} JOIN stored_media m USING (media_id) WHERE m.title IS NOT NULL GROUP BY m.title
"""

STREAM_VISITOR_LOYALTY = f"""
SELECT visitor_id, count(*) AS plays, count(*) > 1 AS is_returning, min(event_time) AS first_seen,
       list(event_time ORDER BY event_time NULLS LAST)[2] AS returned_at, max(event_time) AS last_seen
FROM {DEDUPLICATED_EVENTS} WHERE visitor_id IS NOT NULL GROUP BY visitor_id
"""

STREAM_VIEWING_SESSIONS = f"""
SELECT visitor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS plays
FROM (SELECT *, count(*) FILTER (WHERE event_time > earlier + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY visitor_id ORDER BY event_time) AS session_no
      FROM (SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time) AS earlier
            FROM {DEDUPLICATED_EVENTS} WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL))
GROUP BY visitor_id, session_no
"""
