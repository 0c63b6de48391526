"""Schemas and constants shared by all layers."""

EPOCH_TEXT = "1970-01-01T00:00:00Z"

# The events API page size and the event fields that the library reads.
# `percent_viewed` is read as a string so that one malformed value cannot invalidate the whole page.
PAGE_SIZE = 100
API_EVENT_FIELDS = (
    "visitor_key",
    "ip",
    "country",
    "received_at",
    "created_at",
    "percent_viewed",
)

# A landed event is an API event enriched with the requested media ID, its title and the extraction time.
LANDED_FIELDS = ("target_media_id", "media_name", *API_EVENT_FIELDS, "extracted_at")

# Some landing files wrap their event array in a JSON object under this key.
WRAPPER_FIELD = "root_array_if_wrapped_or_all_fields"

# Deduplication key: rows that match on these three string columns are versions of the same event.
EVENT_KEY = ("media_id", "visitor_id", "captured_timestamp")

# Constants for the gold tables. The three measures are placeholders because the API does not provide them.
UNKNOWN_TITLE = "Unknown Title"
CHANNEL = "On-Site Embedded Channel"
PLAY_COUNT = 1
PLAY_RATE = 1.0
TOTAL_WATCH_TIME = 45

DIM_MEDIA = "dim_media"
DIM_VISITOR = "dim_visitor"
FACT_ENGAGEMENT = "fact_media_engagement"
GOLD_SCHEMAS = {
    FACT_ENGAGEMENT: (
        "media_id string, visitor_id string, date timestamp, play_count bigint, play_rate double, "
        "total_watch_time bigint, watched_percent double"
    ),
    DIM_MEDIA: "media_id string, title string, channel string, created_at timestamp",
    DIM_VISITOR: "visitor_id string, ip_address string, country string",
}

# Bronze stores events in the `verdict=valid` partition and the raw content of corrupt files in `verdict=corrupt`.
BRONZE_PARTITIONS = ["verdict", "load_date"]
BRONZE = (
    f"{', '.join(f'{name} string' for name in LANDED_FIELDS)}, other_fields map<string, string>, "
    "corrupt_content string, source_file string, bronze_ingested_at timestamp, verdict string, load_date date"
)

LANDING_EVENTS = (
    "target_media_id string, media_name string, visitor_key string, ip string, country string, "
    "received_at string, created_at string, percent_viewed string, extracted_at string, load_date date, "
    "embed_url string, device struct<browser: string, platform: string, mobile: boolean>"
)
API_PAGES = "request_id bigint, media_id string, page int, status int, content_type string, body string, fetched_at timestamp"
MEDIA_REPLIES = "request_id bigint, media_id string, status int, body string"
INGEST_MARKS = "media_id string, high_water_mark timestamp"

# Schemas of the tables in a dataset directory, keyed by table name.
DATASET_TABLES = {
    "landing_events": LANDING_EVENTS,
    "landing_files": "file_path string, modified_at timestamp, content string",
    "tracked_media": "media_id string",
    "api_pages": API_PAGES,
    "media_replies": MEDIA_REPLIES,
    "ingest_marks": INGEST_MARKS,
    "stored_plays": (
        "media_id string, visitor_id string, date string, play_count bigint, play_rate double, "
        "total_watch_time bigint, watched_percent double"
    ),
    "stored_media": "media_id string, title string, channel string, created_at string",
    "stored_visitors": "visitor_id string, ip_address string, country string",
    "saved_selections": "selection_id bigint, start_date date, end_date date, title string, country string",
}
