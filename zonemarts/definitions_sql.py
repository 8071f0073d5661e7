"""Shared DuckDB CTEs for the reference queries, over views named after the snapshot tables.

Each package builds its reference queries on these CTEs in its own ``queries_sql`` module. The SQL
favours clarity over scalability and shares no logic with the Spark code. The tests compare the
results of the two implementations.
"""

MARCH_FILTER = "date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'"
NEXT_RUN_FILTER = "date BETWEEN DATE '2022-03-08' AND DATE '2022-04-07'"
HISTORY_FILTER = "date <= DATE '2022-03-31'"
ON_TIME_FILTER = "date - CAST(event.datetime AS DATE) BETWEEN 0 AND 2"
KNOWN_TYPE_FILTER = "event_type IN ('message', 'reaction', 'subscription')"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in km between two positions."""
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def distance_km_sql(left: str, right: str) -> str:
    """Return SQL for the distance in km between the ``lat, lon`` of two table aliases."""
    return km(f"{left}.lat", f"{left}.lon", f"{right}.lat", f"{right}.lon")


def _event_ctes(row_filter: str) -> str:
    return f"""
flat AS (
    SELECT row_number() OVER () AS row_id, date, event_type, event.message_from, event.message_to,
           event.user AS subscriber, event.subscription_channel, event.datetime, lat, lon,
           coalesce(event.user, event.message_from) AS user_id,
           CAST(event.datetime AS DATE) AS day,
           CAST(date_trunc('week', event.datetime) AS DATE) AS week,
           CAST(date_trunc('month', event.datetime) AS DATE) AS month,
           coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_located
    FROM geo_events WHERE {row_filter}),
located AS MATERIALIZED (SELECT * FROM flat WHERE is_located),
city_list AS (
    SELECT CAST(id AS INTEGER) AS city_id, city, CAST(replace(lat, ',', '.') AS DOUBLE) AS lat,
           CAST(replace(lng, ',', '.') AS DOUBLE) AS lon, timezone
    FROM cities),
distances AS (
    SELECT e.*, c.city_id, c.city, c.timezone, {distance_km_sql("e", "c")} AS distance_km,
           round(distance_km, 6) AS rounded_km
    FROM located e, city_list c),
tagged AS (
    SELECT *, (datetime AT TIME ZONE 'UTC') AT TIME ZONE timezone AS local_time
    FROM (SELECT * FROM distances
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rounded_km, city_id) = 1)),
zone_rows AS (SELECT * FROM tagged WHERE datetime IS NOT NULL AND {KNOWN_TYPE_FILTER}),
sent AS (
    SELECT * REPLACE (message_from AS user_id) FROM zone_rows
    WHERE event_type = 'message' AND message_from IS NOT NULL),
track AS (
    SELECT * FROM sent
    QUALIFY row_number() OVER (PARTITION BY user_id, datetime ORDER BY rounded_km, city_id) = 1),
first_messages AS (
    SELECT * FROM track QUALIFY datetime = min(datetime) OVER (PARTITION BY user_id)),
last_messages AS (
    SELECT * FROM track QUALIFY datetime = max(datetime) OVER (PARTITION BY user_id)),
visits AS (
    SELECT *, lag(city) OVER w AS previous_city, lag(datetime) OVER w AS previous_time FROM track
    WINDOW w AS (PARTITION BY user_id ORDER BY datetime)
    QUALIFY previous_city IS DISTINCT FROM city),
runs AS (
    SELECT user_id, city_id, city, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day) AS days, count(*) AS messages
    FROM (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY user_id, city ORDER BY day)
                               AS INTEGER) AS run
          FROM track)
    GROUP BY user_id, city_id, city, run),
homes AS (
    SELECT user_id, city AS home_city, first_day, last_day FROM runs WHERE days >= 28
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_day DESC, days DESC, city_id) = 1)
"""


_PAIR_CTES = f"""
subscriptions AS (
    SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel_id FROM flat
    WHERE event_type = 'subscription' AND subscriber IS NOT NULL
      AND subscription_channel IS NOT NULL),
co_subscribed AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
    FROM subscriptions a JOIN subscriptions b USING (channel_id)
    WHERE a.user_id > b.user_id GROUP BY ALL),
direct AS (
    SELECT *, greatest(message_from, message_to) AS user_left,
           least(message_from, message_to) AS user_right
    FROM flat WHERE event_type = 'message' AND message_from <> message_to),
messaged AS (SELECT DISTINCT user_left, user_right FROM direct),
contacts AS (
    SELECT message_from AS src, message_to AS dst FROM direct
    INTERSECT SELECT message_to, message_from FROM direct),
points AS (SELECT DISTINCT user_id, lat, lon FROM located WHERE user_id IS NOT NULL),
within_2_km AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, min({distance_km_sql("a", "b")}) AS min_km
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE a.user_id > b.user_id GROUP BY ALL HAVING min_km < 2),
near AS (SELECT * FROM within_2_km WHERE min_km < 1),
recommended AS (
    SELECT * FROM near JOIN co_subscribed USING (user_left, user_right)
    ANTI JOIN messaged USING (user_left, user_right))
"""


def _parse_id_sql(field: str) -> str:
    text = f"trim(event.{field}, ' ')"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN CAST({text} AS BIGINT) END"


def _parse_decimal_sql(text: str) -> str:
    is_valid = f"regexp_full_match({text}, '-?[0-9]+([.,][0-9]+)?')"
    return (
        f"CASE WHEN {is_valid} THEN TRY_CAST(replace({text}, ',', '.') AS DOUBLE) END"
    )


_RAW_CTES = rf"""
deliveries AS (
    SELECT delivery_id, date, event_type, lat, lon, event.message,
           {_parse_id_sql("message_from")} AS message_from, {_parse_id_sql("message_to")} AS message_to,
           {_parse_id_sql("user")} AS subscriber,
           {_parse_id_sql("subscription_channel")} AS subscription_channel,
           trim(event.datetime, ' ') AS time_text,
           CASE WHEN time_text >= '1900' AND regexp_full_match(time_text,
                    '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS datetime,
           CASE WHEN trim(event.message_from, ' ') <> '' AND message_from IS NULL
                  OR trim(event.message_to, ' ') <> '' AND message_to IS NULL
                  OR trim(event.user, ' ') <> '' AND subscriber IS NULL
                  OR trim(event.subscription_channel, ' ') <> '' AND subscription_channel IS NULL
                THEN 'bad_id'
                WHEN time_text <> '' AND datetime IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM landing_events),
parsed_lines AS (
    SELECT line_no, [trim(field, ' ') FOR field IN string_split(line, ';')] AS f,
           CASE WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') THEN CAST(f[1] AS BIGINT)
           END AS place_id,
           nullif(f[2], '') AS city, {_parse_decimal_sql("f[3]")} AS lat,
           {_parse_decimal_sql("f[4]")} AS lon, nullif(f[5], '') AS timezone,
           CASE WHEN len(f) <> 5 THEN 'bad_fields' WHEN f[1] = 'id' THEN 'header'
                WHEN place_id IS NULL THEN 'bad_id'
                WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'bad_position'
           END AS fault
    FROM place_lines),
places AS (
    SELECT * FROM parsed_lines WHERE fault IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY place_id))
"""


def build_statement(query: str, row_filter: str = "true") -> str:
    """Wrap ``query`` with the shared CTEs, restricting the log to rows matching ``row_filter``."""
    return f"WITH {_event_ctes(row_filter)}, {_PAIR_CTES}, {_RAW_CTES} SELECT * FROM ({query})"
