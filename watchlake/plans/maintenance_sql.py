"""DuckDB SQL for the expected results of the maintenance queries, computing each final state in a single query."""

from watchlake.plans.refinement_sql import DIM_VISITOR_BUILD
from watchlake.plans.sql_fragments import (
    AVG_WATCHED,
    EVENT_VERSIONS,
    DEDUPLICATED_EVENTS,
    FILE_EVENTS,
    LANDED_FIELDS,
    UNIQUE_VISITORS,
    select_event_fields,
    instant,
)

LOAD_DATE_BACKFILL = f"""
WITH reloaded AS (
    SELECT load_date, {select_event_fields('target_media_id', 'visitor_key')}
    FROM {FILE_EVENTS} WHERE load_date BETWEEN DATE '2024-04-30' AND DATE '2024-05-10'
)
SELECT load_date, count(*) AS events, count(DISTINCT target_media_id) AS videos, count(DISTINCT visitor_key) AS visitors
FROM (SELECT * FROM reloaded
      UNION ALL
      SELECT load_date, target_media_id, visitor_key FROM landing_events ANTI JOIN reloaded USING (load_date))
GROUP BY load_date
"""

INCREMENTAL_REFRESH = f"""
SELECT target_media_id AS media_id, visitor_key AS visitor_id, {instant('received_at')} AS date,
       1::BIGINT AS play_count, 1.0::DOUBLE AS play_rate, 45::BIGINT AS total_watch_time,
       last(percent_viewed ORDER BY extracted_at NULLS FIRST, percent_viewed NULLS FIRST) AS watched_percent
FROM (SELECT {LANDED_FIELDS} FROM {FILE_EVENTS})
GROUP BY target_media_id, visitor_key, received_at
"""

SILVER_UPSERT = f"SELECT * EXCLUDE (load_date, event_time) FROM {DEDUPLICATED_EVENTS}"

DAILY_ROLLUP_MERGE = f"""
SELECT CAST(event_time AS DATE) AS day, media_id, count(*) AS plays, {UNIQUE_VISITORS}, {AVG_WATCHED}
FROM {DEDUPLICATED_EVENTS} WHERE event_time IS NOT NULL GROUP BY day, media_id
"""

FACT_MERGE = f"""
SELECT coalesce(s.media_id, e.media_id) AS media_id, coalesce(s.visitor_id, e.visitor_id) AS visitor_id,
       coalesce(s.date, e.captured_timestamp) AS date, coalesce(s.play_count, 1) AS play_count,
       coalesce(s.play_rate, 1.0) AS play_rate, coalesce(s.total_watch_time, 45) AS total_watch_time,
       CASE WHEN e.surrogate_key IS NULL THEN s.watched_percent ELSE e.watched_percent END AS watched_percent,
       CASE WHEN e.surrogate_key IS NULL THEN 'kept' WHEN s.play_count IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM stored_plays s FULL JOIN {DEDUPLICATED_EVENTS} e
  ON s.media_id IS NOT DISTINCT FROM e.media_id AND s.visitor_id IS NOT DISTINCT FROM e.visitor_id
 AND s.date IS NOT DISTINCT FROM e.captured_timestamp
"""

DIM_MEDIA_UPSERT = f"""
WITH landed AS (
    SELECT media_id, min(event_time) AS first_seen,
           last(title ORDER BY extracted_at, title) FILTER (WHERE title <> 'Unknown Title') AS real_title
    FROM {EVENT_VERSIONS} GROUP BY media_id
)
SELECT media_id, coalesce(real_title, title) AS title, channel, {instant('created_at')} AS created_at, false AS is_new
FROM stored_media LEFT JOIN landed USING (media_id)
UNION ALL
SELECT media_id, coalesce(real_title, 'Unknown Title'), 'On-Site Embedded Channel', first_seen, true
FROM landed ANTI JOIN stored_media USING (media_id)
"""

DIM_VISITOR_UPSERT = f"""
WITH landed AS ({DIM_VISITOR_BUILD}), known AS (SELECT *, true AS was_stored FROM stored_visitors)
SELECT l.*, CASE WHEN was_stored IS NULL THEN 'inserted'
                 WHEN l.ip_address IS DISTINCT FROM k.ip_address OR l.country IS DISTINCT FROM k.country THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM landed l LEFT JOIN known k ON l.visitor_id IS NOT DISTINCT FROM k.visitor_id
UNION ALL
SELECT s.*, 'kept' FROM stored_visitors s ANTI JOIN landed l ON l.visitor_id IS NOT DISTINCT FROM s.visitor_id
"""

MEDIA_TITLE_HISTORY = f"""
WITH daily AS (
    SELECT media_id, load_date, last(title ORDER BY extracted_at, title) AS title
    FROM {EVENT_VERSIONS} WHERE title <> 'Unknown Title' GROUP BY media_id, load_date
), changes AS (
    SELECT * FROM daily QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY media_id ORDER BY load_date)
)
SELECT media_id, CAST(row_number() OVER by_day AS INTEGER) AS version_no, title,
       load_date AS valid_from, lead(load_date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY media_id ORDER BY load_date)
"""
