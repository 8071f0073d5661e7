"""Explicit input schemas, so that jobs avoid schema inference."""

ID_FIELDS = ["message_from", "message_to", "user", "subscription_channel"]
EVENT_FIELDS = [*ID_FIELDS, "datetime", "message"]
LOG_COLUMNS = ["event", "event_type", "lat", "lon", "date"]

LOG_SCHEMA = """
    event struct<message_from: bigint, message_to: bigint, user: bigint,
                 subscription_channel: bigint, datetime: timestamp_ntz, message: string>,
    event_type string, lat double, lon double, date date
"""

TEXT_LOG_SCHEMA = """
    event struct<message_from: string, message_to: string, user: string,
                 subscription_channel: string, datetime: string, message: string>,
    event_type string, lat double, lon double, date date
"""

LANDING_SCHEMA = f"delivery_id bigint, arrived_at timestamp_ntz, {TEXT_LOG_SCHEMA}"
CITY_FILE_SCHEMA = "id string, city string, lat string, lng string, timezone string"
PLACE_LINES_SCHEMA = "line_no bigint, line string"
RUN_REQUESTS_SCHEMA = "request_id bigint, run_date string, depth string"
