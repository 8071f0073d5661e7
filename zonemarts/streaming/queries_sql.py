"""DuckDB SQL for the expected result of each streaming job after all input is processed."""

from zonemarts.definitions_sql import ON_TIME_FILTER, distance_km_sql, build_statement
from zonemarts.ingest.queries_sql import DELIVERED_EVENT_COLUMNS

STREAM_LANDING_INGEST = build_statement(f"""
SELECT date, count(*) AS deliveries, count(*) FILTER (status = 'ok' AND position = 1) AS written,
       count(*) FILTER (status <> 'ok') AS quarantined,
       count(*) FILTER (status = 'ok' AND position > 1) AS dropped_copies
FROM (SELECT *, row_number() OVER (PARTITION BY status, date, {DELIVERED_EVENT_COLUMNS}) AS position
      FROM deliveries)
GROUP BY date
""")

STREAM_ZONE_STATISTICS = build_statement("""
SELECT month, week, city, count(*) FILTER (event_type = 'message') AS week_message,
       count(*) FILTER (event_type = 'reaction') AS week_reaction,
       count(*) FILTER (event_type = 'subscription') AS week_subscription,
       count(DISTINCT message_from) FILTER (event_type = 'message') AS week_user
FROM zone_rows GROUP BY month, week, city
""")

STREAM_ZONE_SLIDING_LOAD = build_statement(
    """
    SELECT city, time_bucket(INTERVAL 6 HOUR, datetime) - to_hours(shift) AS window_start,
           count(*) AS event_rows, count(*) FILTER (event_type = 'message') AS messages
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS shift FROM tagged) GROUP BY city, window_start
    """,
    ON_TIME_FILTER,
)

STREAM_CURRENT_CITY = build_statement(
    "SELECT user_id, city AS act_city, datetime AS last_time, local_time FROM last_messages"
)

STREAM_HOME_CITY = build_statement("SELECT * FROM homes")

STREAM_REGISTRATIONS = build_statement("""
SELECT user_id, datetime AS registered_at, city, first_filed
FROM first_messages JOIN (SELECT user_id, min(date) AS first_filed FROM sent GROUP BY user_id)
USING (user_id)
""")

STREAM_CITY_ARRIVALS = build_statement(
    """
    SELECT user_id, datetime AS arrived_time, city AS to_city, previous_time AS left_time,
           previous_city AS from_city
    FROM visits WHERE previous_city IS NOT NULL
    """,
    ON_TIME_FILTER,
)

STREAM_USER_SESSIONS = build_statement(
    """
    WITH paused AS (
        SELECT *, datetime > lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)
                             + INTERVAL 30 MINUTE AS opens
        FROM flat WHERE user_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY datetime) AS session
        FROM paused)
    SELECT user_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS event_rows,
           count(*) FILTER (event_type = 'message') AS messages
    FROM numbered GROUP BY user_id, session
    """,
    ON_TIME_FILTER,
)

STREAM_NEARBY_SUBSCRIBERS = build_statement(
    f"""
    WITH joins AS (FROM located WHERE event_type = 'subscription')
    SELECT DISTINCT subscription_channel AS channel_id, a.subscriber AS user_left,
           b.subscriber AS user_right, a.datetime AS left_time, b.datetime AS right_time
    FROM joins a JOIN joins b USING (subscription_channel)
    WHERE a.subscriber > b.subscriber AND {distance_km_sql("a", "b")} < 1
      AND b.datetime BETWEEN a.datetime - INTERVAL 24 HOUR AND a.datetime + INTERVAL 24 HOUR
    """,
    ON_TIME_FILTER,
)

STREAM_FRIEND_RECOMMENDATIONS = build_statement(
    "SELECT user_left, user_right FROM recommended"
)
