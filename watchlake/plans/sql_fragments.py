"""DuckDB SQL fragments shared across queries. Timestamps are timezone-naive UTC."""


def instant(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a timestamp, or returns null if it is invalid."""
    return rf"""(CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN TRY_CAST({expr} AS TIMESTAMP) END)"""


def to_finite_number(expr: str) -> str:
    """Build SQL that casts a string to a double, or returns null if it is invalid or non-finite."""
    return f"(CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)"


def extract_json_objects(document: str, path: str = "$") -> str:
    """Build SQL that extracts the array of JSON objects at `path`, or returns null if there is no such array."""
    parsed = f"TRY_CAST({document} AS JSON)"
    return f"""(CASE WHEN json_type({parsed}, '{path}') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type({parsed}, '{path}[*]')) THEN json_extract({parsed}, '{path}[*]') END)"""


def select_event_fields(*names: str) -> str:
    """Build a select list of fields from the JSON object `event`, casting `percent_viewed` to a finite number."""
    field_exprs = {name: f"json_extract_string(event, '$.{name}')" for name in names}
    return ", ".join(
        f"{to_finite_number(expr) if name == 'percent_viewed' else expr} AS {name}"
        for name, expr in field_exprs.items()
    )


API_FIELDS = select_event_fields(
    "visitor_key", "ip", "country", "received_at", "created_at", "percent_viewed"
)
LANDED_FIELDS = f"{select_event_fields('target_media_id', 'media_name')}, {API_FIELDS}, {select_event_fields('extracted_at')}"

PLAYS = "CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays"
UNIQUE_VISITORS = "count(DISTINCT visitor_id) AS unique_visitors"
AVG_WATCHED = (
    "avg(watched_percent) FILTER (WHERE NOT isnan(watched_percent)) AS avg_watched_pct"
)
HEADLINE_METRICS = f"{PLAYS}, {UNIQUE_VISITORS}, {AVG_WATCHED}, count(DISTINCT media_id) AS active_videos"

PLAYS_WITH_TIMESTAMP = (
    f"(SELECT * REPLACE ({instant('date')} AS date) FROM stored_plays)"
)
VISITOR_PLAYS = f"(SELECT * FROM {PLAYS_WITH_TIMESTAMP} WHERE date IS NOT NULL AND visitor_id IS NOT NULL)"

ENRICHED_PLAYS = f"""(
    SELECT p.*, m.title, m.channel, m.created_at, v.ip_address, v.country
    FROM {PLAYS_WITH_TIMESTAMP} p
    LEFT JOIN stored_media m ON p.media_id IS NOT DISTINCT FROM m.media_id
    LEFT JOIN stored_visitors v ON p.visitor_id IS NOT DISTINCT FROM v.visitor_id)"""

EVENT_VERSIONS = f"""(
    SELECT target_media_id AS media_id, visitor_key AS visitor_id, received_at AS captured_timestamp,
           md5(concat_ws('||', target_media_id, visitor_key, received_at)) AS surrogate_key,
           extracted_at, {to_finite_number('percent_viewed')} AS watched_percent,
           media_name AS title, ip AS ip_address, country, load_date, {instant('received_at')} AS event_time
    FROM landing_events)"""

IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY media_id, visitor_id, captured_timestamp
    ORDER BY extracted_at DESC NULLS LAST, watched_percent DESC NULLS LAST,
             title DESC NULLS LAST, ip_address DESC NULLS LAST, country DESC NULLS LAST) = 1"""

DEDUPLICATED_EVENTS = f"(SELECT * FROM {EVENT_VERSIONS} QUALIFY {IS_LATEST_VERSION})"

VALIDATED_PAGES = f"""(
    SELECT *, CASE WHEN status = 200 AND contains(content_type, 'application/json') THEN {extract_json_objects('body')} END AS events
    FROM api_pages)"""

# Simulate client pagination: start at page 1 and request the next page while the previous one was full.
PAGINATED_PAGES = f"""(
    WITH RECURSIVE latest AS (
        SELECT * FROM {VALIDATED_PAGES} QUALIFY request_id = max(request_id) OVER (PARTITION BY media_id, page)
    ), asked(media_id, page) AS (
        SELECT DISTINCT media_id, 1 FROM tracked_media
        UNION ALL
        SELECT media_id, page + 1 FROM asked JOIN latest USING (media_id, page) WHERE len(events) >= 100
    )
    SELECT media_id, page, request_id, events FROM asked LEFT JOIN latest USING (media_id, page))"""

PAGINATED_EVENTS = f"""(
    SELECT media_id, page, CAST(event_no AS INTEGER) AS event_no, {API_FIELDS}
    FROM (SELECT media_id, page, unnest(events) AS event, generate_subscripts(events, 1) AS event_no
          FROM {PAGINATED_PAGES}))"""

TITLES = """(
    SELECT media_id, status,
           CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON), '$.name') = 'VARCHAR'
                THEN json_extract_string(TRY_CAST(body AS JSON), '$.name') END AS looked_up
    FROM media_replies QUALIFY request_id = max(request_id) OVER (PARTITION BY media_id))"""

HIGH_WATER_MARKS = "(SELECT media_id, make_timestamp(max(epoch_us(high_water_mark))) AS saved FROM ingest_marks GROUP BY media_id)"

VALIDATED_FILES = f"""(
    SELECT file_path, content, TRY_CAST(regexp_extract(file_path, 'load_date=([^/]*)/', 1) AS DATE) AS load_date,
           coalesce({extract_json_objects('content')}, {extract_json_objects('content', '$.root_array_if_wrapped_or_all_fields')}) AS events
    FROM landing_files)"""

FILE_EVENTS = (
    f"(SELECT file_path, load_date, unnest(events) AS event FROM {VALIDATED_FILES})"
)
