"""DuckDB SQL reference implementations of the mart queries."""

from zonemarts.analytics.queries_sql import NEAREST_PLACE
from zonemarts.definitions_sql import (
    HISTORY_FILTER,
    MARCH_FILTER,
    NEXT_RUN_FILTER,
    build_statement,
)

_TRAVELS = """
SELECT user_id, list(city ORDER BY datetime) AS travel_array, count(*) AS travel_count
FROM visits GROUP BY user_id
"""

_USER_MART = f"""
SELECT user_id, city AS act_city, home_city, travel_array, travel_count, local_time
FROM last_messages JOIN ({_TRAVELS}) USING (user_id) LEFT JOIN homes USING (user_id)
"""


def _zone_counts_sql(period: str, source: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) FILTER (event_type = 'message') AS {period}_message,
           count(*) FILTER (event_type = 'reaction') AS {period}_reaction,
           count(*) FILTER (event_type = 'subscription') AS {period}_subscription,
           count(DISTINCT message_from) FILTER (event_type = 'message') AS {period}_user
    FROM {source} GROUP BY {group_keys}
    """


def _zone_totals_sql(source: str = "zone_rows", leading_keys: str = "month") -> str:
    weekly_sql = _zone_counts_sql("week", source, f"{leading_keys}, week, city")
    return f"({weekly_sql}) JOIN ({_zone_counts_sql('month', source, f'{leading_keys}, city')}) USING ({leading_keys}, city)"


def _zone_mart_sql(source: str = "zone_rows", leading_keys: str = "month") -> str:
    return f"""
    SELECT {leading_keys}, week, city, month_message, week_message,
           CASE WHEN week_reaction > 0 THEN month_reaction END AS month_reaction,
           nullif(week_reaction, 0) AS week_reaction,
           CASE WHEN week_subscription > 0 THEN month_subscription END AS month_subscription,
           nullif(week_subscription, 0) AS week_subscription, month_user, week_user
    FROM {_zone_totals_sql(source, leading_keys)} WHERE week_message > 0
    """


def _zone_measure_sql(measure: str) -> str:
    return build_statement(f"""
    SELECT month, week, city, month_{measure}, week_{measure} FROM {_zone_totals_sql()} WHERE week_{measure} > 0
    """)


_PAIR_POINT = """
SELECT user_left, user_right, datetime, local_time, city AS zone_id, timezone
FROM (SELECT user_left, user_right, unnest([user_left, user_right]) AS user_id FROM recommended)
JOIN tagged USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_left, user_right ORDER BY rounded_km, city_id, datetime NULLS LAST) = 1
"""

_FRIEND_MART = f"""
SELECT user_left, user_right, local_time, zone_id, current_date AS processed_dttm
FROM ({_PAIR_POINT})
"""

_REQUESTS = r"""
SELECT request_id,
       CASE WHEN day IS NULL THEN 'bad_date' WHEN days >= 1 THEN 'ok'
            ELSE 'bad_depth' END AS status,
       CASE WHEN status = 'ok' THEN day - (days - 1) END AS first_day,
       CASE WHEN status = 'ok' THEN day END AS last_day
FROM (SELECT request_id,
             CASE WHEN regexp_full_match(run_date, '\d{4}-\d\d-\d\d') AND run_date >= '1900'
                  THEN TRY_CAST(run_date AS DATE) END AS day,
             CASE WHEN regexp_full_match(depth, '\d{1,4}') THEN CAST(depth AS INTEGER) END AS days
      FROM run_requests)
"""

USER_LOCATIONS = build_statement(_USER_MART)
USER_LOCATIONS_MART = build_statement(_USER_MART, MARCH_FILTER)
ACT_CITY = build_statement("SELECT user_id, city AS act_city FROM last_messages")
LOCAL_TIME = build_statement("SELECT user_id, local_time FROM last_messages")
HOME_CITY = build_statement("SELECT * FROM homes")
TRAVEL_ARRAY = build_statement(f"SELECT user_id, travel_array FROM ({_TRAVELS})")
TRAVEL_COUNT = build_statement(f"SELECT user_id, travel_count FROM ({_TRAVELS})")
CITY_VISITS = build_statement(
    "SELECT user_id, datetime AS arrived_at, city, previous_city AS came_from FROM visits"
)

ZONE_STATISTICS = build_statement(_zone_mart_sql())
ZONE_STATISTICS_MART = build_statement(_zone_mart_sql(), MARCH_FILTER)
ZONE_MESSAGE_COUNTS = _zone_measure_sql("message")
ZONE_REACTION_COUNTS = _zone_measure_sql("reaction")
ZONE_SUBSCRIPTION_COUNTS = _zone_measure_sql("subscription")
ZONE_USER_COUNTS = _zone_measure_sql("user")
ZONE_EVENTS = build_statement(
    "SELECT month, week, city, event_type, message_from FROM zone_rows"
)

_DELIVERED_ROW = """
struct_pack(message_from, message_to, "user" := subscriber, subscription_channel, datetime,
            message) AS event, event_type, lat, lon, date
"""


def _substitute_log(log_sql: str, query: str) -> str:
    """Return SQL that runs ``query`` with ``geo_events`` replaced by the result of ``log_sql``."""
    return f"WITH other AS ({log_sql}) FROM (WITH geo_events AS (FROM other) FROM ({query}))"


_TEXT_LOG = build_statement(f"SELECT {_DELIVERED_ROW} FROM deliveries")
ZONE_STATISTICS_FROM_TEXT_LOG = _substitute_log(_TEXT_LOG, ZONE_STATISTICS_MART)

_INSTANT_RANK = (
    "row_number() OVER (PARTITION BY event_type, datetime ORDER BY rounded_km, city_id)"
)

ZONE_EVENTS_INSTANT = build_statement(
    f"SELECT month, week, city, event_type, datetime FROM zone_rows QUALIFY {_INSTANT_RANK} = 1"
)

_INSTANT_MART = f"""
WITH instants AS (
    FROM zone_rows QUALIFY row_number() OVER (
        PARTITION BY event_type, datetime
        ORDER BY rounded_km, city_id, message_from NULLS LAST) = 1)
{_zone_mart_sql("instants")}
"""

ZONE_STATISTICS_INSTANT = build_statement(_INSTANT_MART)
ZONE_STATISTICS_INSTANT_MART = build_statement(_INSTANT_MART, MARCH_FILTER)

ZONE_COUNTS_PER_INSTANT = build_statement(f"""
SELECT month, week, city, event_type, count(*) AS event_rows,
       count(*) FILTER (position = 1) AS instant_rows
FROM (SELECT *, {_INSTANT_RANK} AS position FROM zone_rows) GROUP BY month, week, city, event_type
""")

ZONE_STATISTICS_ALL_ZONES = build_statement(f"""
SELECT month, week, city,
       coalesce(month_message, 0) AS month_message, coalesce(week_message, 0) AS week_message,
       coalesce(month_reaction, 0) AS month_reaction, coalesce(week_reaction, 0) AS week_reaction,
       coalesce(month_subscription, 0) AS month_subscription,
       coalesce(week_subscription, 0) AS week_subscription,
       coalesce(month_user, 0) AS month_user, coalesce(week_user, 0) AS week_user
FROM (SELECT * FROM (SELECT DISTINCT month, week FROM zone_rows), (SELECT city FROM city_list))
LEFT JOIN ({_zone_counts_sql("week", "zone_rows", "month, week, city")}) USING (month, week, city)
LEFT JOIN ({_zone_counts_sql("month", "zone_rows", "month, city")}) USING (month, city)
""")

ZONE_REGISTRATIONS = build_statement("""
SELECT DISTINCT month, week, city,
       count(*) OVER (PARTITION BY month, week, city) AS week_registrations,
       count(*) OVER (PARTITION BY month, city) AS month_registrations
FROM first_messages
""")

FRIEND_RECOMMENDATIONS = build_statement(_FRIEND_MART)
FRIEND_RECOMMENDATIONS_MART = build_statement(_FRIEND_MART, MARCH_FILTER)
FRIEND_CANDIDATES = build_statement("SELECT user_left, user_right FROM recommended")
PAIR_ZONE = build_statement(f"SELECT * EXCLUDE (local_time) FROM ({_PAIR_POINT})")

REFRESH_ALL_MARTS = f"""
SELECT 1 AS position, 'user_locations' AS mart, DATE '2022-03-31' AS run_date,
       count(*) AS row_count FROM ({USER_LOCATIONS_MART})
UNION ALL SELECT 2, 'zone_statistics', DATE '2022-03-31', count(*) FROM ({ZONE_STATISTICS_MART})
UNION ALL SELECT 3, 'friend_recommendations', DATE '2022-03-31', count(*)
          FROM ({FRIEND_RECOMMENDATIONS_MART})
"""

MART_AUDIT = f"""
SELECT mart, unnest(['one_row_per_key', 'agrees_with_log', 'agrees_with_itself']) AS rule, checked,
       CAST(0 AS BIGINT) AS violations
FROM (SELECT 'user_locations' AS mart, count(*) AS checked FROM ({USER_LOCATIONS_MART})
      UNION ALL SELECT 'zone_statistics', count(DISTINCT (month, week))
                FROM ({ZONE_STATISTICS_MART})
      UNION ALL SELECT 'friend_recommendations', count(*) FROM ({FRIEND_RECOMMENDATIONS_MART}))
"""

CITY_OVERVIEW_FROM_MARTS = f"""
WITH users AS ({USER_LOCATIONS_MART}), zones AS ({ZONE_STATISTICS_MART}),
     friends AS ({FRIEND_RECOMMENDATIONS_MART})
SELECT c.city,
       (SELECT count(*) FROM users WHERE act_city = c.city) AS current_users,
       (SELECT count(*) FROM users WHERE home_city = c.city) AS home_users,
       (SELECT count(*) FROM users WHERE list_contains(travel_array, c.city)) AS seen_users,
       (SELECT CAST(coalesce(sum(week_message), 0) AS BIGINT) FROM zones
        WHERE zones.city = c.city) AS messages,
       (SELECT count(*) FROM friends WHERE zone_id = c.city) AS recommendations
FROM cities c
"""

RUN_REQUEST_WINDOWS = f"""
SELECT r.*, CASE WHEN status = 'ok' THEN count(e.date) END AS event_rows,
       last_day - first_day + 1 - count(DISTINCT e.date) AS missing_days
FROM ({_REQUESTS}) r LEFT JOIN geo_events e ON e.date BETWEEN first_day AND last_day
GROUP BY request_id, status, first_day, last_day
"""

ZONE_STATISTICS_BACKFILL = build_statement(f"""
WITH windows AS (
    SELECT first_day, last_day AS run_date FROM ({_REQUESTS}) WHERE status = 'ok'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY last_day)),
window_rows AS (SELECT * FROM zone_rows JOIN windows ON date BETWEEN first_day AND run_date)
{_zone_mart_sql("window_rows", "run_date, month")}
""")

USER_LOCATIONS_UPSERT = f"""
WITH earlier AS ({USER_LOCATIONS_MART}), later AS ({build_statement(_USER_MART, NEXT_RUN_FILTER)})
SELECT *, 'insert' AS change FROM later ANTI JOIN earlier USING (user_id)
UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN later USING (user_id)
UNION ALL SELECT *, 'same' FROM (FROM later INTERSECT FROM earlier)
UNION ALL SELECT *, 'update' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (user_id)
"""

FRIEND_RECOMMENDATION_CHANGES = f"""
SELECT user_left, user_right,
       CASE WHEN was AND still THEN 'kept' WHEN still THEN 'new'
            WHEN wrote THEN 'messaged' ELSE 'expired' END AS change
FROM ({build_statement("SELECT user_left, user_right, true AS was FROM recommended", MARCH_FILTER)})
FULL JOIN ({build_statement("SELECT user_left, user_right, true AS still FROM recommended", NEXT_RUN_FILTER)})
    USING (user_left, user_right)
LEFT JOIN ({build_statement("SELECT *, true AS wrote FROM messaged", NEXT_RUN_FILTER)})
    USING (user_left, user_right)
"""

ZONE_COUNTS_INCREMENTAL = build_statement(f"""
SELECT month, week, city, event_type, count(*) FILTER ({HISTORY_FILTER}) AS events_before,
       count(*) AS events_after
FROM zone_rows GROUP BY month, week, city, event_type
""")

USER_CITY_HISTORY_MERGE = build_statement("""
SELECT user_id, datetime AS valid_from,
       lead(datetime) OVER (PARTITION BY user_id ORDER BY datetime) AS valid_to, city
FROM visits
""")

_USER_OVERVIEW = f"""
SELECT user_id, act_city, home_city, travel_array, travel_count, local_time, city_messages,
       coalesce(pairs, 0) AS recommendations
FROM ({USER_LOCATIONS_MART})
LEFT JOIN (SELECT city AS act_city, CAST(sum(week_message) AS BIGINT) AS city_messages
           FROM ({ZONE_STATISTICS_MART}) GROUP BY city) USING (act_city)
FULL JOIN (SELECT user_id, count(*) AS pairs
           FROM (SELECT unnest([user_left, user_right]) AS user_id
                 FROM ({FRIEND_RECOMMENDATIONS_MART}))
           GROUP BY user_id) USING (user_id)
"""

MARTS_FROM_TEXT_LOG = _substitute_log(_TEXT_LOG, _USER_OVERVIEW)

PLACE_FOOTFALL_MART = build_statement(f"""
WITH instants AS (
    SELECT user_id, datetime, week, place_id FROM located JOIN ({NEAREST_PLACE}) USING (lat, lon)
    WHERE user_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, datetime ORDER BY round(distance_km, 6) NULLS LAST, place_id) = 1),
marked AS (
    SELECT *, place_id = lag(place_id) OVER w
              AND datetime <= lag(datetime) OVER w + INTERVAL 30 MINUTE AS goes_on
    FROM instants WINDOW w AS (PARTITION BY user_id ORDER BY datetime)),
stays AS (
    SELECT user_id, place_id, min(week) AS week,
           (epoch_us(max(datetime)) - epoch_us(min(datetime))) / 60e6 AS length
    FROM (SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
                    OVER (PARTITION BY user_id ORDER BY datetime) AS stay FROM marked)
    WHERE place_id IS NOT NULL GROUP BY user_id, place_id, stay)
SELECT place_id, week, count(*) AS visits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (week = first_week) AS new_visitors,
       avg(length) AS mean_minutes
FROM (SELECT *, min(week) OVER (PARTITION BY user_id, place_id) AS first_week FROM stays)
GROUP BY place_id, week
""")

# Table name -> (key columns, query).
_MARTS = {
    "user_locations": ("user_id", USER_LOCATIONS_MART),
    "zone_statistics": ("month, week, city", ZONE_STATISTICS_MART),
    "friend_recommendations": ("user_left, user_right", FRIEND_RECOMMENDATIONS_MART),
}
_STORED_TABLES = _MARTS | {
    "zone_counts": (
        "month, week, city, event_type",
        f"SELECT * EXCLUDE (events_before) FROM ({ZONE_COUNTS_INCREMENTAL})",
    ),
    "user_city_history": ("user_id, valid_from", USER_CITY_HISTORY_MERGE),
}

_MART_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}', DATE '2022-03-31', (SELECT count(*) FROM ({query})),
               (SELECT count(*) FROM ({_substitute_log("FROM cleaned", query)})), 0"""
    for name, (_, query) in _MARTS.items()
)

DORMANT_USER_ERASURE = f"""
WITH dormant AS (
    SELECT id FROM (SELECT unnest([event.user, event.message_from]) AS id, date FROM geo_events)
    WHERE id IS NOT NULL GROUP BY id HAVING max(date) < (SELECT max(date) - 30 FROM geo_events)),
remaining AS (
    SELECT *, (event.message_to IN (FROM dormant)) IS TRUE AS is_masked FROM geo_events
    WHERE (event.user IN (FROM dormant) OR event.message_from IN (FROM dormant)) IS NOT TRUE),
cleaned AS (
    SELECT * REPLACE (
        struct_update(event, message_to := IF(is_masked, NULL, event.message_to)) AS event)
    FROM remaining)
SELECT 'event_log' AS table_name, date, count(*) AS rows_before,
       (SELECT count(*) FROM cleaned c WHERE c.date = e.date) AS rows_after,
       (SELECT count(*) FROM cleaned c WHERE c.date = e.date AND is_masked) AS masked_rows
FROM geo_events e GROUP BY date
UNION ALL {_MART_SIZES}
"""

_BATCHES = """
SELECT delivery_id, IF(arrived_at < TIMESTAMP '2022-04-01', 1, 2) AS batch FROM landing_events
"""


def _deliveries_sql(max_batch: int) -> str:
    return build_statement(
        f"FROM deliveries JOIN ({_BATCHES}) USING (delivery_id) WHERE batch <= {max_batch}"
    )


def _merged_log_sql(max_batch: int) -> str:
    return f"""
    SELECT event, event_type, lat, lon, date
    FROM (SELECT event, event_type, lat, lon, date, 0 AS batch, NULL AS delivery_id FROM geo_events
          UNION ALL SELECT {_DELIVERED_ROW}, batch, delivery_id
                    FROM ({_deliveries_sql(max_batch)}) WHERE status = 'ok')
    QUALIFY delivery_id IS NULL OR row_number() OVER (
        PARTITION BY event.message_from, event.message_to, event.user, event.subscription_channel,
                     event.datetime, event.message, event_type, lat, lon
        ORDER BY batch, delivery_id) = 1
    """


def _changes_per_batch_sql(
    table_name: str, join_keys: str, state_queries: list[str]
) -> str:
    state_ctes = ", ".join(
        f"state{n} AS MATERIALIZED ({query})" for n, query in enumerate(state_queries)
    )
    counts_sql = " UNION ALL ".join(f"""
        SELECT {n} AS batch, '{table_name}' AS table_name,
               (SELECT count(*) FROM state{n} ANTI JOIN state{n - 1} USING ({join_keys})) AS inserted,
               (SELECT count(*) FROM state{n - 1} ANTI JOIN state{n} USING ({join_keys})) AS deleted,
               (SELECT count(*) FROM (FROM state{n} EXCEPT FROM state{n - 1})
                SEMI JOIN state{n - 1} USING ({join_keys})) AS updated,
               (SELECT count(*) FROM state{n}) AS row_count
        """ for n in (1, 2))
    return f"(WITH {state_ctes} {counts_sql})"


_STATES = {
    name: (keys, [_substitute_log(_merged_log_sql(n), query) for n in range(3)])
    for name, (keys, query) in _STORED_TABLES.items()
}
_QUARANTINED = [
    f"SELECT delivery_id FROM ({_deliveries_sql(n)}) WHERE status <> 'ok'"
    for n in range(3)
]

LATE_DELIVERY_REFRESH = " UNION ALL ".join(
    _changes_per_batch_sql(name, keys, queries)
    for name, (keys, queries) in (
        _STATES | {"quarantine": ("delivery_id", _QUARANTINED)}
    ).items()
)
