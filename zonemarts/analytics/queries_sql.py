"""DuckDB reference queries that define the expected results of the exact analyses."""

from zonemarts.definitions_sql import (
    HISTORY_FILTER,
    km,
    distance_km_sql,
    build_statement,
)

_EVENT_AND_CITY = "user_id, event_type, datetime, lat, lon, city_id, city, distance_km"
_MOMENTS = """
SELECT DISTINCT user_id, datetime, lat, lon FROM located
WHERE user_id IS NOT NULL AND datetime IS NOT NULL
"""
_DEGREES = "SELECT src, count(*) AS degree FROM contacts GROUP BY src"

NEAREST_CITY = build_statement(f"SELECT {_EVENT_AND_CITY}, local_time FROM tagged")
EVENT_CITY_DISTANCE = build_statement(f"SELECT {_EVENT_AND_CITY} FROM distances")

CITY_RADIUS_AUDIENCE = build_statement("""
SELECT c.city, radius_km, count(d.city) AS event_rows, count(DISTINCT user_id) AS users
FROM (SELECT city, unnest([5, 25, 100]) AS radius_km FROM city_list) c
LEFT JOIN distances d ON d.city = c.city AND distance_km < radius_km
GROUP BY ALL
""")

NEAREST_PLACE = build_statement(f"""
WITH positions AS (SELECT lat, lon, count(*) AS event_rows FROM located GROUP BY ALL),
best AS (
    SELECT e.lat, e.lon, place_id, {distance_km_sql("e", "p")} AS distance_km
    FROM positions e JOIN places p ON p.lat BETWEEN e.lat - 0.05 AND e.lat + 0.05
    WHERE distance_km < 5
    QUALIFY row_number() OVER (
        PARTITION BY e.lat, e.lon ORDER BY round(distance_km, 6), place_id) = 1)
SELECT * FROM positions LEFT JOIN best USING (lat, lon)
""")

ACTIVITY_HEATMAP = build_statement("""
SELECT cells_per_degree, CAST(floor(lat * cells_per_degree) AS INTEGER) AS lat_cell,
       CAST(floor(IF(lon = 180, -180, lon) * cells_per_degree) AS INTEGER) AS lon_cell,
       count(*) AS event_rows, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM located) GROUP BY ALL
""")

ACTIVITY_HOTSPOTS = build_statement("""
WITH RECURSIVE presence AS (
    SELECT DISTINCT user_id, [CAST(floor(lat * 128) AS INTEGER),
                              CAST(floor(IF(lon = 180, -180, lon) * 128) AS INTEGER)] AS cell
    FROM located WHERE user_id IS NOT NULL),
busy AS (SELECT cell, count(*) AS users FROM presence GROUP BY cell HAVING users >= 5),
touching AS (
    SELECT a.cell, b.cell AS other FROM busy a, busy b
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) IN (0, 1, 46079)),
linked AS (
    SELECT * FROM touching
    UNION SELECT l.cell, t.other FROM linked l JOIN touching t ON l.other = t.cell),
areas AS (SELECT cell, min(other) AS lowest, count(*) AS hotspot_cells FROM linked GROUP BY cell),
audiences AS (
    SELECT lowest, count(DISTINCT user_id) AS hotspot_users
    FROM presence JOIN areas USING (cell) GROUP BY lowest)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, users, lowest[1] AS hotspot_lat_cell,
       lowest[2] AS hotspot_lon_cell, hotspot_cells, hotspot_users
FROM busy JOIN areas USING (cell) JOIN audiences USING (lowest)
""")

FILL_MISSING_CITY = build_statement("""
WITH sightings AS (
    SELECT user_id, datetime, city FROM tagged WHERE user_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, datetime ORDER BY rounded_km, city_id) = 1)
SELECT e.user_id, e.event_type, e.datetime, s.datetime AS seen_at, s.city
FROM (FROM flat WHERE NOT is_located AND user_id IS NOT NULL AND datetime IS NOT NULL) e
ASOF LEFT JOIN sightings s ON e.user_id = s.user_id AND e.datetime >= s.datetime
""")

CITY_DAY_RUNS = build_statement(
    "SELECT * EXCLUDE (city_id), days >= 28 AS is_home_run FROM runs"
)

DISTINCT_CITY_COUNT = build_statement("""
SELECT user_id, count(*) AS city_count, list(city ORDER BY reached) AS first_visit_order,
       CAST(sum(stays) AS BIGINT) AS visits
FROM (SELECT user_id, city, min(datetime) AS reached, count(*) AS stays FROM visits GROUP BY ALL)
GROUP BY user_id
""")

HOME_CITY_MOVES = build_statement("""
SELECT user_id, lag(city) OVER w AS from_city, lag(last_day) OVER w AS left_on, city AS to_city,
       first_day AS settled_on
FROM runs WHERE days >= 28
WINDOW w AS (PARTITION BY user_id ORDER BY first_day, last_day, city_id)
QUALIFY from_city <> to_city
""")

TRIPS_FROM_BASE_CITY = build_statement("""
WITH bases AS (
    SELECT user_id, city AS base_city FROM track GROUP BY user_id, city, city_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT day) DESC, city_id) = 1),
steps AS (
    SELECT *, count(*) FILTER (city = base_city) OVER w AS trip, lag(city) OVER w AS previous_city,
           lead(datetime) OVER w AS next_time
    FROM track JOIN bases USING (user_id) WINDOW w AS (PARTITION BY user_id ORDER BY datetime))
SELECT user_id, base_city, min(datetime) AS started_at, max(datetime) AS ended_at,
       list(city ORDER BY datetime) FILTER (city IS DISTINCT FROM previous_city) AS route,
       last(next_time ORDER BY datetime) AS returned_at
FROM steps WHERE city <> base_city GROUP BY user_id, base_city, trip
""")

CITY_TRAVEL_FLOWS = build_statement("""
SELECT week, previous_city AS from_city, city AS to_city, count(*) AS moves,
       count(DISTINCT user_id) AS travellers,
       median((epoch_us(datetime) - epoch_us(previous_time)) / 3.6e9) AS median_gap_hours
FROM visits WHERE previous_city IS NOT NULL GROUP BY ALL
""")

TOP_TRAVEL_ROUTES = build_statement("""
WITH routes AS (
    SELECT user_id, list(city) OVER w AS names, list(city_id) OVER w AS ids FROM visits
    WINDOW w AS (PARTITION BY user_id ORDER BY datetime ROWS 2 PRECEDING) QUALIFY len(ids) = 3),
counted AS (
    SELECT names, ids, count(DISTINCT user_id) AS travellers, count(*) AS occurrences
    FROM routes GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY travellers DESC, occurrences DESC, ids) AS INTEGER)
           AS route_rank,
       names[1] AS first_city, names[2] AS second_city, names[3] AS third_city,
       travellers, occurrences
FROM counted QUALIFY route_rank <= 50
""")

IMPOSSIBLE_TRAVEL = build_statement(f"""
SELECT user_id, datetime, lat, lon, previous_time,
       {km("from_lat", "from_lon", "lat", "lon")} AS distance_km,
       distance_km / nullif((epoch_us(datetime) - epoch_us(previous_time)) / 3.6e9, 0) AS speed_kmh
FROM (SELECT *, lag(datetime) OVER w AS previous_time, lag(lat) OVER w AS from_lat,
             lag(lon) OVER w AS from_lon
      FROM ({_MOMENTS}) WINDOW w AS (PARTITION BY user_id ORDER BY datetime, lat, lon))
WHERE previous_time IS NOT NULL AND distance_km > 100 AND coalesce(speed_kmh > 1000, true)
""")

OVERNIGHT_CITY = build_statement("""
SELECT user_id, city, count(DISTINCT night) AS nights, max(night) AS last_night,
       nights / sum(nights) OVER (PARTITION BY user_id) AS share
FROM (SELECT *, CAST(local_time AS DATE) - CAST(hour(local_time) < 8 AS INTEGER) AS night
      FROM tagged WHERE user_id IS NOT NULL AND hour(local_time) NOT BETWEEN 8 AND 19)
GROUP BY user_id, city_id, city
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY nights DESC, last_night DESC, city_id) = 1
""")

_USUAL_POSITIONS = """
SELECT user_id, lat AS usual_lat, lon AS usual_lon FROM located GROUP BY user_id, lat, lon
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, lat, lon) = 1
"""

CORRESPONDENT_DISTANCES = build_statement(f"""
WITH usual (user_id, lat, lon) AS ({_USUAL_POSITIONS}),
pairs AS (
    SELECT user_left, user_right, count(*) AS messages, count(DISTINCT message_from) AS writers,
           CASE WHEN a.lat + b.lat IS NOT NULL THEN {distance_km_sql("a", "b")} END AS apart
    FROM direct LEFT JOIN usual a ON a.user_id = user_left
    LEFT JOIN usual b ON b.user_id = user_right GROUP BY ALL)
SELECT list_max([edge FOR edge IN [0, 1, 5, 25, 100, 1000] IF edge <= apart]) AS from_km,
       count(*) AS pairs, count(*) FILTER (writers = 2) AS mutual_pairs,
       CAST(sum(messages) AS BIGINT) AS messages
FROM pairs GROUP BY from_km
""")

USER_MOBILITY_RANGE = build_statement(f"""
WITH usual AS ({_USUAL_POSITIONS})
SELECT user_id, count(*) AS event_rows, count(DISTINCT (lat, lon)) AS positions,
       usual_lat, usual_lon, max(away) AS max_km, sqrt(avg(away * away)) AS rms_km
FROM (SELECT *, {km("usual_lat", "usual_lon", "lat", "lon")} AS away
      FROM located JOIN usual USING (user_id))
GROUP BY ALL
""")

ZONE_ROLLING_ACTIVE_USERS = build_statement("""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM geo_events)
SELECT c.city, c.day, count(DISTINCT user_id) FILTER (s.day = c.day) AS users_1d,
       count(DISTINCT user_id) FILTER (s.day > c.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_31d
FROM (SELECT city, day FROM city_list, calendar) c
LEFT JOIN sent s ON s.city = c.city AND s.day BETWEEN c.day - 30 AND c.day
GROUP BY c.city, c.day
""")

ZONE_AUDIENCE_GROWTH = build_statement("""
WITH active AS (
    SELECT DISTINCT city, user_id, week, min(week) OVER (PARTITION BY city, user_id) AS first_week
    FROM sent),
week_before AS (SELECT city, user_id, week + 7 AS week, true AS was_active FROM active)
SELECT city, week, count(first_week) AS active_users,
       count(*) FILTER (week = first_week) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (week > first_week AND was_active IS NULL) AS returning_users,
       count(*) FILTER (first_week IS NULL) AS lost_users
FROM active FULL JOIN week_before USING (city, user_id, week)
WHERE week <= (SELECT max(week) FROM sent) GROUP BY city, week
""")

ZONE_COHORT_RETENTION = build_statement("""
WITH cohorts AS (
    SELECT user_id, city, week AS cohort_week,
           count(*) OVER (PARTITION BY city, week) AS cohort_users
    FROM first_messages)
SELECT c.city, cohort_week, CAST((t.week - cohort_week) // 7 AS INTEGER) AS week_offset,
       cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM cohorts c JOIN track t USING (user_id)
GROUP BY c.city, cohort_week, week_offset, cohort_users
""")

ZONE_LOCAL_HOUR_ACTIVITY = build_statement("""
SELECT city, CAST(isodow(local_time) AS INTEGER) AS local_weekday,
       CAST(hour(local_time) AS INTEGER) AS local_hour,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM zone_rows GROUP BY city, local_weekday, local_hour
""")

ZONE_RESIDENTS_AND_VISITORS = build_statement("""
SELECT month, city, count(DISTINCT user_id) FILTER (home_city = city) AS residents,
       count(DISTINCT user_id) FILTER (home_city <> city) AS visitors,
       count(DISTINCT user_id) FILTER (home_city IS NULL) AS no_home
FROM track LEFT JOIN homes USING (user_id) GROUP BY month, city
""")

ZONE_TOP_CHANNELS = build_statement("""
WITH won AS (
    SELECT DISTINCT city, subscription_channel AS channel_id, subscriber FROM tagged
    WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND channel_id IS NOT NULL),
totals AS (SELECT channel_id, count(DISTINCT subscriber) AS total FROM won GROUP BY ALL)
SELECT city,
       CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, channel_id) AS INTEGER)
           AS channel_rank,
       channel_id, count(*) AS subscribers, count(*) / total AS local_share
FROM won JOIN totals USING (channel_id) GROUP BY city, channel_id, total
QUALIFY channel_rank <= 10
""")

INTERCITY_MESSAGE_FLOWS = build_statement("""
SELECT m.city AS from_city, coalesce(t.city, '(unknown)') AS to_city, count(*) AS messages,
       count(DISTINCT m.message_from) AS senders
FROM (FROM sent WHERE message_from <> message_to) m
ASOF LEFT JOIN track t ON m.message_to = t.user_id AND m.datetime >= t.datetime
GROUP BY ALL
""")

PAIRS_WITHIN_KM = build_statement("SELECT * FROM near")

PAIRS_NEVER_MESSAGED = build_statement(
    "SELECT user_left, user_right FROM near EXCEPT SELECT * FROM messaged"
)

NEARBY_ENCOUNTERS = build_statement(f"""
WITH moments AS ({_MOMENTS})
SELECT user_left, user_right, count(*) AS encounters, count(DISTINCT CAST(met AS DATE)) AS days,
       min(met) AS first_time, max(met) AS last_time
FROM (SELECT a.user_id AS user_left, b.user_id AS user_right,
             greatest(a.datetime, b.datetime) AS met
      FROM moments a JOIN moments b
        ON b.datetime BETWEEN a.datetime - INTERVAL 30 MINUTE AND a.datetime + INTERVAL 30 MINUTE
      WHERE a.user_id > b.user_id AND {distance_km_sql("a", "b")} < 1)
GROUP BY ALL
""")

NEAREST_USERS = build_statement(f"""
WITH latest AS (
    SELECT * FROM ({_MOMENTS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC, lat, lon) = 1),
around AS (
    SELECT a.user_id, b.user_id AS neighbour_id, {distance_km_sql("a", "b")} AS distance_km
    FROM latest a, latest b WHERE a.user_id <> b.user_id AND distance_km < 5)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(distance_km, 6), neighbour_id)
            AS INTEGER) AS neighbour_rank,
       neighbour_id, distance_km
FROM around QUALIFY neighbour_rank <= 5
""")

TOP_FRIEND_RECOMMENDATIONS = build_statement("""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id
                               ORDER BY shared_channels DESC, round(min_km, 6), suggested_id)
            AS INTEGER) AS suggestion_rank,
       suggested_id, shared_channels, min_km
FROM (SELECT *, unnest([user_left, user_right]) AS user_id,
             unnest([user_right, user_left]) AS suggested_id
      FROM recommended)
QUALIFY suggestion_rank <= 10
""")

RECOMMENDATION_RADIUS_FUNNEL = build_statement("""
WITH sharing AS (FROM within_2_km SEMI JOIN co_subscribed USING (user_left, user_right)),
strangers AS (FROM sharing ANTI JOIN messaged USING (user_left, user_right)),
served AS (SELECT unnest([user_left, user_right]) AS user_id, min_km FROM strangers)
SELECT radius_m,
       (SELECT count(*) FROM within_2_km WHERE min_km < radius_m / 1000) AS near_pairs,
       (SELECT count(*) FROM sharing WHERE min_km < radius_m / 1000) AS channel_pairs,
       (SELECT count(*) FROM strangers WHERE min_km < radius_m / 1000) AS recommended_pairs,
       (SELECT count(DISTINCT user_id) FROM served WHERE min_km < radius_m / 1000) AS users_served
FROM (SELECT unnest([250, 500, 1000, 2000]) AS radius_m)
""")

RECOMMENDATION_BACKTEST = build_statement(
    f"""
    WITH later AS ({build_statement("SELECT *, true AS wrote FROM messaged", f"NOT {HISTORY_FILTER}")}),
    candidates AS (
        SELECT user_left, wrote, least(coalesce(shared_channels, 0), 3) AS shared
        FROM near ANTI JOIN messaged USING (user_left, user_right)
        LEFT JOIN co_subscribed USING (user_left, user_right)
        LEFT JOIN later USING (user_left, user_right))
    SELECT shared_channels, count(user_left) AS pairs, count(wrote) AS connected,
           connected / nullif(pairs, 0) AS connect_rate
    FROM (SELECT unnest([0, 1, 2, 3]) AS shared_channels)
    LEFT JOIN candidates ON shared = shared_channels GROUP BY shared_channels
    """,
    HISTORY_FILTER,
)

CANONICAL_PAIR = build_statement(
    "SELECT user_left, user_right, message_from = user_left AS from_left, datetime FROM direct"
)

MESSAGED_PAIRS = build_statement("""
SELECT user_left, user_right, count(*) FILTER (message_from = user_left) AS left_to_right,
       count(*) FILTER (message_from = user_right) AS right_to_left,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM direct GROUP BY user_left, user_right
""")

CO_SUBSCRIBED_PAIRS = build_statement("""
SELECT c.*, m.user_left IS NULL AS never_messaged
FROM co_subscribed c LEFT JOIN messaged m USING (user_left, user_right)
""")

FRIENDS_OF_FRIENDS = build_statement(f"""
WITH degrees AS ({_DEGREES}),
common AS (
    SELECT a.src AS user_left, b.src AS user_right, count(*) AS common_contacts
    FROM contacts a JOIN contacts b USING (dst) WHERE a.src > b.src GROUP BY ALL)
SELECT common.*, common_contacts / (l.degree + r.degree - common_contacts) AS jaccard
FROM common ANTI JOIN messaged USING (user_left, user_right)
JOIN degrees l ON l.src = user_left JOIN degrees r ON r.src = user_right
""")

RELATED_CHANNELS = build_statement("""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM subscriptions),
pairs AS (
    SELECT a.channel_id, b.channel_id AS related_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (user_id) WHERE a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size)
SELECT channel_id,
       CAST(row_number() OVER (PARTITION BY channel_id
                               ORDER BY jaccard DESC, shared_users DESC, related_id)
            AS INTEGER) AS related_rank,
       related_id, shared_users, jaccard
FROM pairs QUALIFY related_rank <= 5
""")

CONTACT_TRIANGLES = build_statement(f"""
WITH closed AS (
    SELECT a.src FROM contacts a JOIN contacts b ON a.src = b.src AND a.dst < b.dst
    JOIN contacts c ON c.src = a.dst AND c.dst = b.dst)
SELECT d.src AS user_id, degree AS contacts, count(closed.src) AS triangles,
       triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM ({_DEGREES}) d LEFT JOIN closed ON closed.src = d.src GROUP BY d.src, degree
""")

CONTACT_COMPONENTS = build_statement("""
WITH RECURSIVE linked AS (
    SELECT src AS origin, src AS user_id FROM contacts GROUP BY src HAVING src < min(dst)
    UNION SELECT origin, dst FROM linked JOIN contacts ON src = user_id WHERE dst > origin)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT user_id, min(origin) AS component_id FROM linked GROUP BY user_id)
""")

RECOMMENDATION_HOPS = build_statement("""
WITH walks AS (
    SELECT src, dst, 1 AS steps FROM contacts
    UNION SELECT a.src, b.dst, 2 FROM contacts a JOIN contacts b ON a.dst = b.src)
SELECT user_left, user_right, min(l.steps + r.steps) AS hops
FROM recommended LEFT JOIN walks l ON l.src = user_left
LEFT JOIN walks r ON r.src = user_right AND r.dst = l.dst
GROUP BY ALL
""")

# Each recursive step carries forward all users labelled so far; the final step is the result.
CITY_FROM_CONTACTS = build_statement("""
WITH RECURSIVE links AS MATERIALIZED (FROM contacts),
steps AS (
    (SELECT 0 AS step, user_id, city_id, 0 AS round_no, CAST(0 AS BIGINT) AS votes
     FROM tagged WHERE user_id IS NOT NULL GROUP BY user_id, city_id
     QUALIFY row_number() OVER (
         PARTITION BY user_id ORDER BY count(DISTINCT date) DESC, city_id) = 1)
    UNION ALL
    (WITH added AS (
         SELECT step + 1, dst, city_id, step + 1, count(*) FROM steps JOIN links ON src = user_id
         WHERE dst NOT IN (SELECT user_id FROM steps) GROUP BY step, dst, city_id
         QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, city_id) = 1)
     FROM added
     UNION ALL SELECT * REPLACE (step + 1 AS step) FROM steps WHERE EXISTS (FROM added)))
SELECT user_id, city, round_no, votes
FROM (SELECT src AS user_id FROM links EXCEPT SELECT user_id FROM located)
LEFT JOIN (FROM steps WHERE step = round_no) USING (user_id) LEFT JOIN city_list USING (city_id)
""")
