"""DuckDB reference SQL for the audit queries."""

from watchlake.plans.sql_fragments import (
    EVENT_VERSIONS,
    DEDUPLICATED_EVENTS,
    FILE_EVENTS,
    IS_LATEST_VERSION,
    VALIDATED_PAGES,
    PLAYS_WITH_TIMESTAMP,
    VISITOR_PLAYS,
    select_event_fields,
    instant,
)

_ARRIVALS = f"""(
    SELECT CAST(min(event_time) AS DATE) AS day, min(load_date) AS load_date
    FROM {EVENT_VERSIONS} GROUP BY media_id, visitor_id, captured_timestamp)"""


def _build_check_sql(check_name: str, table: str, violation_predicate: str) -> str:
    return f"""SELECT '{check_name}' AS check_name, count(*) FILTER (WHERE violated) AS violations, count(*) AS checked
               FROM (SELECT {violation_predicate} AS violated FROM {table} t)"""


def _not_exists_sql(table: str, join_key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {table} o WHERE o.{join_key} IS NOT DISTINCT FROM t.{join_key})"


INGEST_RECONCILIATION = f"""
WITH served AS (
    SELECT DISTINCT media_id, {select_event_fields('visitor_key', 'received_at')}
    FROM (SELECT media_id, unnest(events) AS event FROM {VALIDATED_PAGES})
), gaps AS (
    SELECT media_id, count(*) AS missing, count(*) FILTER (WHERE {instant('received_at')} <= landed_until) AS skipped
    FROM (SELECT * FROM served EXCEPT SELECT target_media_id, visitor_key, received_at FROM landing_events)
    LEFT JOIN (SELECT media_id, max(event_time) AS landed_until FROM {EVENT_VERSIONS} GROUP BY media_id) USING (media_id)
    GROUP BY media_id
)
SELECT media_id, served, coalesce(missing, 0) AS missing, coalesce(skipped, 0) AS skipped
FROM (SELECT media_id, count(*) AS served FROM served GROUP BY media_id) LEFT JOIN gaps USING (media_id)
"""

LANDING_SCHEMA_DRIFT = f"""
WITH events AS {FILE_EVENTS},
fields AS (SELECT list(DISTINCT name) AS names FROM (SELECT unnest(json_keys(event)) AS name FROM events)),
counts AS (
    SELECT load_date, field_name, count(*) AS events, count(json_type(event, '/' || field_name)) AS present,
           count(json_extract_string(event, '/' || field_name)) AS filled
    FROM (SELECT load_date, event, unnest((SELECT names FROM fields)) AS field_name FROM events)
    WHERE load_date IS NOT NULL GROUP BY load_date, field_name
)
SELECT *, CASE sign(present) - sign(lag(present) OVER (PARTITION BY field_name ORDER BY load_date))
               WHEN 1 THEN 'added' WHEN -1 THEN 'dropped' ELSE 'none' END AS drift
FROM counts
"""

LOAD_QUALITY_REPORT = f"""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
    FROM landing_events
)
SELECT d.load_date, count(c.load_date) AS delivered,
       (SELECT count(*) FROM {_ARRIVALS} a WHERE a.load_date = d.load_date) AS new_events,
       count(c.load_date) FILTER (WHERE visitor_id IS NULL) AS no_visitor,
       count(c.load_date) FILTER (WHERE title IS NULL OR title = 'Unknown Title') AS no_title,
       count(c.load_date) FILTER (WHERE event_time IS NULL) AS bad_time,
       count(c.load_date) FILTER (WHERE coalesce(watched_percent, -1) NOT BETWEEN 0 AND 100) AS bad_percent
FROM calendar d LEFT JOIN {EVENT_VERSIONS} c ON c.load_date = d.load_date
GROUP BY d.load_date
"""

LOAD_ALERTS = f"""
WITH measures AS (
    UNPIVOT (SELECT *, delivered AS volume, delivered - new_events AS repeats FROM ({LOAD_QUALITY_REPORT}))
    ON volume, repeats, no_visitor, no_title, bad_time, bad_percent INTO NAME measure VALUE counted
)
SELECT m.load_date, m.measure,
       m.counted / CASE WHEN m.measure = 'volume' THEN 1 ELSE nullif(m.delivered, 0) END AS observed,
       sum(b.counted) / CASE WHEN m.measure = 'volume' THEN count(b.counted) ELSE sum(b.delivered) END AS usual,
       coalesce((m.measure = 'volume' AND (observed = 0 OR observed * 2 < usual))
                OR (observed > usual * 2 AND observed > 0.02), false) AS is_alert
FROM measures m
LEFT JOIN measures b ON b.measure = m.measure AND b.delivered > 0 AND m.load_date - b.load_date BETWEEN 1 AND 7
GROUP BY m.load_date, m.measure, m.counted, m.delivered
"""

REDELIVERY_CONFLICTS = f"""
SELECT media_id, visitor_id, captured_timestamp, count(*) AS copies,
       count(DISTINCT [watched_percent]) AS percents, count(DISTINCT [title]) AS titles,
       count(DISTINCT [ip_address]) AS addresses, count(DISTINCT [country]) AS countries
FROM {EVENT_VERSIONS} GROUP BY media_id, visitor_id, captured_timestamp
HAVING greatest(percents, titles, addresses, countries) > 1
"""

LATE_ARRIVAL_REPORT = f"""
SELECT *, plays_so_far / max(plays_so_far) OVER (PARTITION BY day) AS share_so_far
FROM (SELECT day, load_date, CAST(load_date - day AS INTEGER) AS delay_days, count(*) AS new_plays,
             CAST(sum(count(*)) OVER (PARTITION BY day ORDER BY load_date) AS BIGINT) AS plays_so_far
      FROM {_ARRIVALS} WHERE day IS NOT NULL GROUP BY day, load_date)
"""

LOOKBACK_COVERAGE = f"""
WITH copies AS (
    SELECT target_media_id AS media_id, visitor_key, received_at, load_date,
           coalesce(received_at, created_at) AS time_text, {instant('time_text')} AS event_time
    FROM landing_events
), loads AS (
    SELECT media_id, load_date, max(event_time) AS latest FROM copies GROUP BY media_id, load_date
), arrivals AS (
    SELECT event_time,
           (SELECT max(latest) FROM loads l WHERE l.media_id = e.media_id AND l.load_date < e.load_date) AS mark
    FROM (SELECT media_id, event_time, min(load_date) AS load_date FROM copies
          WHERE event_time IS NOT NULL GROUP BY media_id, visitor_key, received_at, time_text, event_time) e
)
SELECT *, 1 - missed / nullif(events, 0) AS share_caught
FROM (SELECT lookback_hours, (SELECT count(*) FROM arrivals) AS events,
             (SELECT count(*) FROM arrivals WHERE event_time <= mark - to_hours(lookback_hours)) AS missed
      FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS lookback_hours))
"""

DOUBLE_COUNTED_PLAYS = f"""
SELECT media_id, visitor_id, date, count(*) AS spellings,
       CAST(sum(play_count) - max(play_count) AS BIGINT) AS surplus_plays
FROM {VISITOR_PLAYS} WHERE media_id IS NOT NULL GROUP BY media_id, visitor_id, date HAVING spellings > 1
"""

SILVER_VERSION_DIFF = f"""
SELECT n.media_id, n.visitor_id, n.captured_timestamp,
       CASE WHEN o.surrogate_key IS NULL THEN 'added' ELSE 'revised' END AS change_kind,
       o.watched_percent AS old_percent, n.watched_percent AS new_percent
FROM {DEDUPLICATED_EVENTS} n
LEFT JOIN (SELECT * FROM {EVENT_VERSIONS} WHERE load_date <= DATE '2024-04-15' QUALIFY {IS_LATEST_VERSION}) o
  ON n.media_id = o.media_id AND n.visitor_id IS NOT DISTINCT FROM o.visitor_id
 AND n.captured_timestamp IS NOT DISTINCT FROM o.captured_timestamp
WHERE o.surrogate_key IS NULL OR o.watched_percent IS DISTINCT FROM n.watched_percent
"""

GOLD_INTEGRITY_CHECK = " UNION ALL ".join(
    [
        _build_check_sql(
            "media_key",
            "stored_media",
            "media_id IS NULL OR count(*) OVER (PARTITION BY media_id) > 1",
        ),
        _build_check_sql(
            "visitor_key",
            "stored_visitors",
            "visitor_id IS NULL OR count(*) OVER (PARTITION BY visitor_id) > 1",
        ),
        _build_check_sql(
            "orphan_media", "stored_plays", _not_exists_sql("stored_media", "media_id")
        ),
        _build_check_sql(
            "orphan_visitor",
            "stored_plays",
            _not_exists_sql("stored_visitors", "visitor_id"),
        ),
        _build_check_sql(
            "unused_media", "stored_media", _not_exists_sql("stored_plays", "media_id")
        ),
        _build_check_sql(
            "unused_visitor",
            "stored_visitors",
            _not_exists_sql("stored_plays", "visitor_id"),
        ),
        _build_check_sql("play_date", PLAYS_WITH_TIMESTAMP, "date IS NULL"),
        _build_check_sql(
            "percent_range",
            "stored_plays",
            "isnan(watched_percent) OR watched_percent NOT BETWEEN 0 AND 100",
        ),
        _build_check_sql(
            "country_code",
            "stored_visitors",
            "NOT regexp_full_match(country, '[A-Z]{2}')",
        ),
    ]
)
