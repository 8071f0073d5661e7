"""DuckDB SQL equivalents of the ingest queries, defining their expected results."""

from zonemarts.definitions_sql import KNOWN_TYPE_FILTER, MARCH_FILTER, build_statement

_FLAT_EVENTS = """
SELECT date, event_type, message_from, message_to, subscriber, subscription_channel, datetime,
       lat, lon
FROM flat
"""

# The event deduplication key, as named in the delivery schema and in the event log schema.
DELIVERED_EVENT_COLUMNS = """
message_from, message_to, subscriber, subscription_channel, datetime, message, event_type, lat, lon
"""
_LOGGED_EVENT_COLUMNS = """
event.message_from, event.message_to, event.user, event.subscription_channel, event.datetime,
event.message, event_type, lat, lon
"""

EVENT_PROJECTION = build_statement(_FLAT_EVENTS)
SCAN_DATE_WINDOW = build_statement(_FLAT_EVENTS, MARCH_FILTER)

FILTER_EVENT_TYPE = build_statement("""
SELECT message_from, message_to, datetime, lat, lon FROM flat
WHERE event_type = 'message' AND datetime IS NOT NULL
""")

LOCATED_USERS = build_statement(
    "SELECT user_id, datetime, lat, lon FROM located WHERE user_id IS NOT NULL"
)

LOAD_CITIES = build_statement(
    "SELECT city_id AS id, city, lat AS lat_geo, lon AS lon_geo, timezone FROM city_list"
)

LOAD_PLACES = build_statement("""
SELECT line_no, coalesce(l.fault, IF(p.place_id IS NULL, 'repeat', 'ok')) AS status, p.place_id,
       p.city, p.lat AS lat_geo, p.lon AS lon_geo, p.timezone
FROM parsed_lines l LEFT JOIN places p USING (line_no)
""")

EVENT_LOG_PARTITIONING = """
SELECT date, count(*) AS event_rows, count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions,
       CAST(coalesce(sum(strlen(event.message)), 0) AS BIGINT) AS body_bytes,
       min(event.datetime) AS first_time, max(event.datetime) AS last_time
FROM geo_events GROUP BY date
"""

LANDING_EVENTS_TYPED = build_statement("""
SELECT delivery_id, status, message_from, message_to, subscriber, subscription_channel, datetime
FROM deliveries
""")

LANDING_EVENTS_MERGE = build_statement(f"""
WITH everything AS (
    SELECT {DELIVERED_EVENT_COLUMNS}, date, delivery_id, status FROM deliveries
    UNION ALL SELECT {_LOGGED_EVENT_COLUMNS}, date, NULL, 'ok' FROM geo_events),
judged AS (
    SELECT date, CASE WHEN delivery_id IS NULL THEN 'logged' WHEN status <> 'ok' THEN 'rejected'
                      WHEN row_number() OVER copies = 1 THEN 'inserted' ELSE 'skipped' END AS fate
    FROM everything
    WINDOW copies AS (PARTITION BY status, {DELIVERED_EVENT_COLUMNS} ORDER BY delivery_id NULLS FIRST))
SELECT date, count(*) FILTER (fate = 'logged') AS rows_before,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate IN ('logged', 'inserted')) AS rows_after
FROM judged GROUP BY date
""")

EVENT_LOG_DEDUP = f"""
SELECT date, count(*) AS rows_before, count(*) FILTER (date > first_date) AS resent_rows,
       count(*) FILTER (date = first_date AND position > 1) AS repeated_rows,
       count(*) FILTER (position = 1) AS rows_after
FROM (SELECT date, min(date) OVER copies AS first_date, row_number() OVER copies AS position
      FROM geo_events WINDOW copies AS (PARTITION BY {_LOGGED_EVENT_COLUMNS} ORDER BY date))
GROUP BY date
"""

EVENT_QUALITY_REPORT = build_statement(f"""
SELECT date, count(*) AS event_rows, count(*) FILTER (({KNOWN_TYPE_FILTER}) IS NOT TRUE) AS unknown_type,
       count(*) FILTER (datetime IS NULL) AS no_time,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND NOT is_located) AS bad_position,
       count(*) FILTER (event_type = 'message' AND message_from IS NULL
                        OR event_type = 'subscription' AND subscriber IS NULL) AS no_user,
       count(*) FILTER (subscriber <> message_from) AS two_users,
       count(*) FILTER (day < date) AS late_rows, count(*) FILTER (day > date) AS early_rows,
       count(*) FILTER ({KNOWN_TYPE_FILTER} AND datetime IS NOT NULL AND is_located) AS usable_rows
FROM flat GROUP BY date
""")
