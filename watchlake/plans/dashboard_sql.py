"""DuckDB reference SQL for the dashboard queries with their default filters."""

from watchlake.plans.sql_fragments import (
    AVG_WATCHED,
    ENRICHED_PLAYS,
    HEADLINE_METRICS,
    PLAYS,
    PLAYS_WITH_TIMESTAMP,
    UNIQUE_VISITORS,
)

DASHBOARD_REFRESH = f"""
WITH kept AS (
    SELECT * FROM {ENRICHED_PLAYS} QUALIFY date IS NOT NULL OR count(date) OVER () = 0
), labelled AS (
    SELECT 'total' AS panel, 'all' AS label, * FROM kept
    UNION ALL SELECT 'day', strftime(date, '%Y-%m-%d'), * FROM kept
    UNION ALL SELECT 'title', title, * FROM kept
    UNION ALL SELECT 'country', country, * FROM kept
    UNION ALL SELECT 'depth', least(floor(watched_percent / 5) * 5, 95)::INTEGER::VARCHAR, *
              FROM kept WHERE watched_percent BETWEEN 0 AND 100
    UNION ALL SELECT 'loyalty', CASE sign(sum(play_count) OVER (PARTITION BY visitor_id) - 1)
                                     WHEN 1 THEN 'returning' WHEN 0 THEN 'one_time' END, *
              FROM kept WHERE visitor_id IS NOT NULL
)
SELECT * FROM (SELECT panel, label, {HEADLINE_METRICS} FROM labelled WHERE label IS NOT NULL GROUP BY panel, label)
QUALIFY panel <> 'country' OR row_number() OVER (PARTITION BY panel ORDER BY unique_visitors DESC, label) <= 20
"""

ENRICHED_VIEW = f"SELECT * FROM {ENRICHED_PLAYS}"

FILTERED_RECORDS = f"""
SELECT * FROM {ENRICHED_PLAYS}
WHERE CAST(date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND title = 'Welcome Tour' AND country = 'US'
"""

CSV_EXPORT = f"""
SELECT nullif(media_id, '') AS media_id, nullif(visitor_id, '') AS visitor_id, date,
       play_count, play_rate, total_watch_time,
       CASE WHEN NOT isnan(watched_percent) THEN watched_percent END AS watched_percent,
       nullif(title, '') AS title, nullif(channel, '') AS channel, nullif(created_at, '') AS created_at,
       nullif(ip_address, '') AS ip_address, nullif(country, '') AS country
FROM {ENRICHED_PLAYS} WHERE CAST(date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
"""

FILTER_OPTIONS = f"""
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY label) AS option_no, label
FROM (SELECT 'title' AS filter_name, title AS label FROM {ENRICHED_PLAYS} UNION SELECT 'country', country FROM {ENRICHED_PLAYS})
WHERE label IS NOT NULL
UNION ALL SELECT 'title', 0, 'All videos'
UNION ALL SELECT 'country', 0, 'All countries'
"""

DATE_BOUNDS = f"""
SELECT count(*) > 0 AS has_rows, count(date) > 0 AS has_dates, min(date) AS min_date, max(date) AS max_date,
       CAST(min(date) AS DATE) AS first_day, CAST(max(date) AS DATE) AS last_day
FROM {PLAYS_WITH_TIMESTAMP}
"""

HEADLINE_KPIS = f"SELECT {HEADLINE_METRICS} FROM stored_plays"

DAILY_TREND = f"""
SELECT CAST(date AS DATE) AS day, {PLAYS}, {UNIQUE_VISITORS}
FROM {PLAYS_WITH_TIMESTAMP} WHERE date IS NOT NULL GROUP BY day ORDER BY day
"""

WATCH_HISTOGRAM = """
SELECT bin, CASE WHEN bin > 0 THEN (bin - 1) * 5::DOUBLE END AS lower_edge,
       CASE WHEN bin < 21 THEN bin * 5::DOUBLE END AS upper_edge, count(*) AS events
FROM (SELECT CAST(CASE WHEN watched_percent < 0 THEN 0 WHEN watched_percent > 100 THEN 21
                       WHEN watched_percent = 100 THEN 20 ELSE floor(watched_percent / 5) + 1 END AS INTEGER) AS bin
      FROM stored_plays WHERE NOT isnan(watched_percent))
GROUP BY bin
"""

VIDEO_PERFORMANCE = f"""
SELECT title, {PLAYS}, {UNIQUE_VISITORS}, {AVG_WATCHED}, rank() OVER (ORDER BY sum(play_count) DESC) AS plays_rank
FROM {ENRICHED_PLAYS} WHERE title IS NOT NULL GROUP BY title ORDER BY plays DESC, title
"""

VISITORS_BY_COUNTRY = f"SELECT country, {UNIQUE_VISITORS} FROM {ENRICHED_PLAYS} WHERE country IS NOT NULL GROUP BY country"

TOP_COUNTRIES = f"""
SELECT *, CAST(row_number() OVER (ORDER BY unique_visitors DESC, country) AS INTEGER) AS place
FROM ({VISITORS_BY_COUNTRY}) QUALIFY place <= 20
"""

TOP_VIDEOS_PER_COUNTRY = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY sum(play_count) DESC, title) AS INTEGER) AS place,
       title, {PLAYS}, {UNIQUE_VISITORS}, {AVG_WATCHED}
FROM {ENRICHED_PLAYS} WHERE country IS NOT NULL AND title IS NOT NULL GROUP BY country, title QUALIFY place <= 10
"""

PLAYS_PER_VISITOR = f"SELECT visitor_id, {PLAYS} FROM stored_plays WHERE visitor_id IS NOT NULL GROUP BY visitor_id"

LOYALTY_SPLIT = f"""
SELECT count(*) FILTER (WHERE plays > 1) AS returning_viewers, count(*) FILTER (WHERE plays = 1) AS one_time_viewers
FROM ({PLAYS_PER_VISITOR})
"""

SELECTION_KPIS = f"""
SELECT selection_id, {HEADLINE_METRICS},
       count(DISTINCT visitor_id) FILTER (WHERE visitor_plays > 1) AS returning_viewers,
       count(DISTINCT visitor_id) FILTER (WHERE visitor_plays = 1) AS one_time_viewers
FROM saved_selections LEFT JOIN (
    SELECT selection_id, p.*, sum(play_count) OVER (PARTITION BY selection_id, visitor_id) AS visitor_plays
    FROM saved_selections s JOIN {ENRICHED_PLAYS} p
      ON (start_date IS NULL OR end_date IS NULL OR CAST(date AS DATE) BETWEEN start_date AND end_date)
     AND (coalesce(s.title, 'All videos') = 'All videos' OR s.title = p.title)
     AND (coalesce(s.country, 'All countries') = 'All countries' OR s.country = p.country)
) USING (selection_id)
GROUP BY selection_id
"""

KPI_CUBE = f"""
SELECT title, country, {HEADLINE_METRICS}
FROM {ENRICHED_PLAYS} GROUP BY CUBE (title, country)
HAVING count(*) > 0 AND (title IS NOT NULL OR grouping(title) = 1) AND (country IS NOT NULL OR grouping(country) = 1)
"""
