"""DuckDB SQL for the expected results of the ingestion queries."""

from watchlake.plans.sql_fragments import (
    VALIDATED_PAGES,
    HIGH_WATER_MARKS,
    TITLES,
    PAGINATED_EVENTS,
    PAGINATED_PAGES,
    instant,
)

_EVENT_TIME = instant("coalesce(received_at, created_at)")

API_INGEST = f"""
SELECT media_id AS target_media_id, coalesce(looked_up, 'Unknown Title') AS media_name,
       visitor_key, ip, country, received_at, created_at, percent_viewed,
       '2024-05-01T03:00:00Z' AS extracted_at, DATE '2024-05-01' AS load_date
FROM {PAGINATED_EVENTS} LEFT JOIN {TITLES} USING (media_id)
WHERE coalesce(received_at, created_at) > '2024-04-24T00:00:00Z'
"""

INCREMENTAL_INGEST = f"""
WITH fresh AS (
    SELECT media_id, count(*) AS landed, max(event_time) AS latest
    FROM (SELECT *, {_EVENT_TIME} AS event_time FROM {PAGINATED_EVENTS}) LEFT JOIN {HIGH_WATER_MARKS} USING (media_id)
    WHERE coalesce(received_at, created_at) IS NOT NULL
      AND (event_time IS NULL OR event_time > coalesce(saved - INTERVAL 1 HOUR, TIMESTAMP '1970-01-01'))
    GROUP BY media_id
), walks AS (
    SELECT media_id, bool_or(request_id IS NOT NULL AND events IS NULL) AS failed FROM {PAGINATED_PAGES} GROUP BY media_id
)
SELECT media_id, saved AS old_mark, coalesce(landed, 0) AS landed, failed,
       CASE WHEN failed THEN saved ELSE greatest(saved, latest) END AS new_mark
FROM walks LEFT JOIN {HIGH_WATER_MARKS} USING (media_id) LEFT JOIN fresh USING (media_id)
"""

RECOVER_INGEST_MARKS = f"""
SELECT media_id, coalesce(saved, TIMESTAMP '1970-01-01') AS saved_mark, landed_until,
       greatest(saved_mark, landed_until) AS new_mark, new_mark > saved_mark AS advanced
FROM (SELECT DISTINCT media_id FROM tracked_media)
LEFT JOIN {HIGH_WATER_MARKS} USING (media_id)
LEFT JOIN (SELECT target_media_id AS media_id, max({_EVENT_TIME}) AS landed_until
           FROM landing_events GROUP BY 1) USING (media_id)
"""

PAGED_EVENTS_SOURCE = f"SELECT * FROM {PAGINATED_EVENTS}"

PAGING_OUTCOMES = f"""
SELECT media_id, page AS stop_page,
       CASE WHEN request_id IS NULL THEN 'missing' WHEN events IS NULL THEN 'bad'
            WHEN len(events) = 0 THEN 'empty' ELSE 'short' END AS stop_reason,
       CAST(coalesce(sum(len(events)) OVER (PARTITION BY media_id), 0) AS BIGINT) AS events_read
FROM {PAGINATED_PAGES}
QUALIFY page = max(page) OVER (PARTITION BY media_id)
"""

REJECTED_PAGES = f"""
SELECT request_id, media_id, page, status,
       CASE WHEN status <> 200 THEN 'status' WHEN contains(content_type, 'application/json') THEN 'body'
            ELSE 'content_type' END AS reason,
       substring(body, 1, 200) AS body_preview
FROM {VALIDATED_PAGES} WHERE events IS NULL
"""

MEDIA_METADATA_SOURCE = f"""
SELECT media_id, status, coalesce(looked_up, 'Unknown Title') AS media_name
FROM (SELECT DISTINCT media_id FROM tracked_media) LEFT JOIN {TITLES} USING (media_id)
"""

ATTACH_MEDIA_TITLE = f"""
SELECT target_media_id, visitor_key, received_at, extracted_at, coalesce(looked_up, 'Unknown Title') AS media_name,
       coalesce(looked_up, 'Unknown Title') IS DISTINCT FROM e.media_name AS changed
FROM landing_events e LEFT JOIN {TITLES} ON target_media_id = media_id
"""

INCREMENTAL_FILTER = f"""
SELECT target_media_id, visitor_key, received_at, created_at, extracted_at,
       {_EVENT_TIME} AS event_time, coalesce(saved, TIMESTAMP '1970-01-01') AS mark
FROM landing_events LEFT JOIN {HIGH_WATER_MARKS} ON target_media_id = media_id
WHERE coalesce(received_at, created_at) IS NOT NULL AND (event_time IS NULL OR event_time > mark)
"""

LANDING_JSON_SINK = """
SELECT load_date, target_media_id, media_name, visitor_key, ip, country, received_at, created_at,
       percent_viewed, extracted_at, embed_url, device.platform AS device_platform
FROM landing_events
"""
