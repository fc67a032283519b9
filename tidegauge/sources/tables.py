"""Input table schemas. Each table is stored at ``<folder>/<name>.parquet``, as a file or a directory."""

from tidegauge.model import LABELS, OTHER_LABELS

_RESPONSE_FIELDS = "http_status int, body string"

_LABELLED_POINT_SCHEMA = (
    "point_id long, datasource_uid string, metric string, series_id long, ts timestamp_ltz, value double, "
    + ", ".join(f"{name} string" for name in LABELS)
)
# The ``OTHER_LABELS`` column is optional and is null for tables that lack it.
METRIC_POINTS_SCHEMA = f"{_LABELLED_POINT_SCHEMA}, {OTHER_LABELS} string"
RAW_SAMPLES_SCHEMA = "sample_id long, series_ref long, ts timestamp_ltz, value double, received_at timestamp_ltz"
SERIES_LABELS_SCHEMA = "series_ref long, datasource_uid string, metric string, labels array<struct<name: string, value: string>>"
METRIC_FILES_SCHEMA = (
    "file_id long, datasource_uid string, file_name string, csv_text string"
)
NAME_RESPONSES_SCHEMA = f"run_id long, datasource_uid string, from_text string, to_text string, utc_offset_min int, {_RESPONSE_FIELDS}"
FRAME_RESPONSES_SCHEMA = f"response_id long, run_id long, datasource_uid string, metric string, fetched_at timestamp_ltz, {_RESPONSE_FIELDS}"
QUERY_RESPONSES_SCHEMA = f"response_id long, query_kind string, dashboard_id long, expr string, fetched_at timestamp_ltz, {_RESPONSE_FIELDS}"
SCRAPE_TEXTS_SCHEMA = f"scrape_id long, job string, instance string, scraped_at timestamp_ltz, {_RESPONSE_FIELDS}"
DASHBOARD_DOCS_SCHEMA = (
    f"dashboard_id long, fetched_at timestamp_ltz, {_RESPONSE_FIELDS}"
)
DASHBOARD_INDEX_SCHEMA = (
    "dashboard_id long, dashboard_uid string, title string, folder string"
)
DATASOURCES_SCHEMA = "datasource_id long, datasource_uid string, datasource_name string, datasource_type string"
EVENTS_SCHEMA = "event_id long, ts timestamp_ltz, user_id long, event_type string, value double, props string"

# Required columns for each table.
SCHEMAS = {
    "metric_points": _LABELLED_POINT_SCHEMA,
    "raw_samples": RAW_SAMPLES_SCHEMA,
    "series_labels": SERIES_LABELS_SCHEMA,
    "metric_files": METRIC_FILES_SCHEMA,
    "name_responses": NAME_RESPONSES_SCHEMA,
    "frame_responses": FRAME_RESPONSES_SCHEMA,
    "query_responses": QUERY_RESPONSES_SCHEMA,
    "scrape_texts": SCRAPE_TEXTS_SCHEMA,
    "dashboard_docs": DASHBOARD_DOCS_SCHEMA,
    "dashboard_index": DASHBOARD_INDEX_SCHEMA,
    "datasources": DATASOURCES_SCHEMA,
    "events": EVENTS_SCHEMA,
}
