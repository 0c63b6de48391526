"""DuckDB reference SQL for the audience queries, not optimized for scale."""

from watchlake.plans.maintenance_sql import MEDIA_TITLE_HISTORY
from watchlake.plans.sql_fragments import (
    AVG_WATCHED,
    DEDUPLICATED_EVENTS,
    HEADLINE_METRICS,
    PLAYS,
    PLAYS_WITH_TIMESTAMP,
    VISITOR_PLAYS,
    to_finite_number,
)

_WEEK = "CAST(date_trunc('week', date) AS DATE)"

CHANNEL_PERFORMANCE = f"""
SELECT site, platform, {HEADLINE_METRICS}
FROM (SELECT target_media_id AS media_id, visitor_key AS visitor_id, 1 AS play_count,
             {to_finite_number('percent_viewed')} AS watched_percent, device.platform AS platform,
             nullif(lower(regexp_extract(embed_url, '^[A-Za-z]+://([^/?#@]*@)?([^/?#:]*)', 2)), '') AS site
      FROM landing_events
      QUALIFY row_number() OVER (
          PARTITION BY media_id, visitor_id, received_at
          ORDER BY extracted_at DESC, watched_percent DESC NULLS LAST,
                   site DESC NULLS LAST, platform DESC NULLS LAST) = 1)
GROUP BY site, platform
"""

VIDEO_RETENTION_CURVE = """
SELECT media_id, depth, count(*) FILTER (WHERE watched_percent >= depth) AS reached, reached / count(*) AS share
FROM (SELECT *, CAST(unnest(generate_series(5, 100, 5)) AS INTEGER) AS depth FROM stored_plays)
WHERE media_id IS NOT NULL AND NOT isnan(watched_percent) GROUP BY media_id, depth
"""

ROLLING_AUDIENCE = f"""
WITH visits AS (
    SELECT DISTINCT visitor_id, CAST(date AS DATE) AS played,
           CAST(min(date) OVER (PARTITION BY visitor_id) AS DATE) AS first_played
    FROM {VISITOR_PLAYS}
), calendar AS (
    SELECT CAST(unnest(generate_series(min(played), max(played), INTERVAL 1 DAY)) AS DATE) AS day FROM visits
)
SELECT day, count(DISTINCT visitor_id) FILTER (WHERE first_played = day) AS new_visitors,
       count(DISTINCT visitor_id) FILTER (WHERE played = day) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (WHERE played > day - 7) AS visitors_7d,
       count(DISTINCT visitor_id) AS visitors_28d
FROM calendar LEFT JOIN visits ON played BETWEEN day - 27 AND day GROUP BY day
"""

COHORT_RETENTION = f"""
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(DISTINCT visitor_id) AS visitors,
       min(members) AS cohort_size, visitors / cohort_size AS retention
FROM (SELECT *, count(DISTINCT visitor_id) OVER (PARTITION BY cohort_week) AS members
      FROM (SELECT visitor_id, {_WEEK} AS week, min({_WEEK}) OVER (PARTITION BY visitor_id) AS cohort_week
            FROM {VISITOR_PLAYS}))
GROUP BY cohort_week, week
"""

WEEKLY_VIDEO_GROWTH = f"""
WITH used AS (
    SELECT media_id, {_WEEK} AS week_start, play_count, max({_WEEK}) OVER () AS last_week
    FROM {PLAYS_WITH_TIMESTAMP} WHERE date IS NOT NULL AND media_id IS NOT NULL
), weeks AS (
    SELECT media_id,
           CAST(unnest(generate_series(min(week_start), max(last_week), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM used GROUP BY media_id
)
SELECT *, lag(plays) OVER (PARTITION BY media_id ORDER BY week_start) AS previous_plays,
       plays / nullif(previous_plays, 0) - 1 AS growth
FROM (SELECT media_id, week_start, {PLAYS} FROM weeks LEFT JOIN used USING (media_id, week_start) GROUP BY ALL)
"""

PLAYS_BY_TITLE_VERSION = f"""
SELECT coalesce(v.media_id, e.media_id) AS media_id, v.* EXCLUDE (media_id),
       count(surrogate_key) AS plays, {AVG_WATCHED}
FROM ({MEDIA_TITLE_HISTORY}) v FULL JOIN {DEDUPLICATED_EVENTS} e
  ON e.media_id = v.media_id AND event_time IS NOT NULL
 AND (version_no = 1 OR event_time >= valid_from) AND (valid_to IS NULL OR event_time < valid_to)
GROUP BY ALL
"""

VIEWING_SESSIONS = f"""
SELECT visitor_id, min(date) AS session_start, max(date) AS session_end, {PLAYS},
       count(DISTINCT media_id) AS videos, {AVG_WATCHED}
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY visitor_id ORDER BY date) AS session_no
      FROM (SELECT *, date > lag(date) OVER (PARTITION BY visitor_id ORDER BY date) + INTERVAL 30 MINUTE AS opens
            FROM {VISITOR_PLAYS}))
GROUP BY visitor_id, session_no
"""

NEXT_VIDEO_TRANSITIONS = f"""
SELECT from_media, to_media, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_media) AS share
FROM (SELECT lag(media_id) OVER in_order AS from_media, media_id AS to_media, lag(date) OVER in_order AS earlier, date
      FROM {VISITOR_PLAYS} WHERE media_id IS NOT NULL
      WINDOW in_order AS (PARTITION BY visitor_id ORDER BY date, media_id))
WHERE from_media <> to_media AND date <= earlier + INTERVAL 30 MINUTE
GROUP BY from_media, to_media
"""

BURST_TRAFFIC = f"""
SELECT visitor_id, max(burst) AS peak_plays, first(date ORDER BY burst DESC, date) AS peak_at, count(*) AS plays
FROM (SELECT *, count(*) OVER (PARTITION BY visitor_id ORDER BY date RANGE INTERVAL 10 MINUTE PRECEDING) AS burst
      FROM {VISITOR_PLAYS})
GROUP BY visitor_id HAVING peak_plays >= 20
"""

RELATED_VIDEOS = """
WITH views AS (
    SELECT media_id, visitor_id, count(*) OVER (PARTITION BY media_id) AS audience
    FROM stored_plays WHERE media_id IS NOT NULL AND visitor_id IS NOT NULL GROUP BY media_id, visitor_id
)
SELECT a.media_id,
       CAST(row_number() OVER (PARTITION BY a.media_id ORDER BY count(*) DESC, b.media_id) AS INTEGER) AS place,
       b.media_id AS related_media, count(*) AS shared_visitors,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM views a JOIN views b ON a.visitor_id = b.visitor_id AND a.media_id <> b.media_id
GROUP BY a.media_id, b.media_id, a.audience, b.audience QUALIFY place <= 5
"""

# PageRank scores are proportional to the sum of damped weights over all walks that end at a video.
VIDEO_JOURNEY_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED ({NEXT_VIDEO_TRANSITIONS}),
arrivals(step, media_id, weight) AS (
    SELECT DISTINCT 0, media_id, 1::DOUBLE FROM {VISITOR_PLAYS} WHERE media_id IS NOT NULL
    UNION ALL
    SELECT step + 1, to_media, 0.85 * sum(weight * share)
    FROM arrivals JOIN links ON from_media = media_id WHERE step < 200 GROUP BY step, to_media
)
SELECT media_id, sum(weight) / sum(sum(weight)) OVER () AS score FROM arrivals GROUP BY media_id
"""

VISITOR_IDENTITY_GROUPS = """
WITH RECURSIVE sightings AS (
    SELECT ip, visitor_key FROM landing_events WHERE visitor_key IS NOT NULL AND ip <> ''
    GROUP BY ip, visitor_key QUALIFY count(*) OVER (PARTITION BY ip) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.visitor_key AS one, b.visitor_key AS other FROM sightings a JOIN sightings b USING (ip)
), reached(visitor_id, origin) AS (
    SELECT DISTINCT visitor_key, visitor_key FROM landing_events WHERE visitor_key IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = visitor_id WHERE origin < other
)
SELECT visitor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY visitor_id
"""
