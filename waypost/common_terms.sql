-- Terms that the SQL definitions share.
WITH
-- Stored events and deliveries together, flat.
all_events AS (
    SELECT delivered, feed_id, arrived_at, event_type, date, lat, lon,
           event.message_id AS message_id, event.message_from AS message_from, event.message_to AS message_to,
           event.datetime AS datetime, event."user" AS "user", event.subscription_channel AS channel_id,
           event.message AS message,
           coalesce(event.message_from, event."user") AS actor,
           coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located,
           date_trunc('month', date)::DATE AS month,
           date_trunc('week', date)::DATE AS week,
           CASE WHEN regexp_full_match(event.datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND event.datetime >= '0001'
                THEN try_strptime(event.datetime, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM (
        SELECT false AS delivered, * FROM geo_events
        UNION ALL BY NAME
        SELECT true AS delivered, * FROM geo_event_feed
    )
),
usable_places AS (
    SELECT * FROM (
        SELECT list, id, city,
               TRY_CAST(replace(trim(lat, ' '), ',', '.') AS DOUBLE) AS lat,
               TRY_CAST(replace(trim(lng, ' '), ',', '.') AS DOUBLE) AS lon
        FROM (SELECT 'cities' AS list, * FROM geo_cities UNION ALL SELECT 'localities', * FROM geo_localities) AS raw
        WHERE regexp_full_match(raw.lat, ' *-?[0-9]+([.,][0-9]+)? *')
          AND regexp_full_match(raw.lng, ' *-?[0-9]+([.,][0-9]+)? *')
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
cities AS (SELECT id, city, lat, lon FROM usable_places WHERE list = 'cities'),
nearest_cities AS (
    SELECT p.lat, p.lon, c.id AS zone_id, c.city,
           2 * 6371 * asin(least(1, sqrt(sin(radians(p.lat - c.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(p.lon - c.lon) / 2) ^ 2))) AS distance
    FROM (SELECT DISTINCT lat, lon FROM all_events WHERE located) AS p, cities AS c
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY round(distance, 9), c.id) = 1
),
all_zoned AS (SELECT * FROM all_events JOIN nearest_cities USING (lat, lon)),
-- Unlocated events fall in the city with the lowest id.
all_placed AS (
    SELECT * FROM all_zoned
    UNION ALL BY NAME
    SELECT * FROM all_events, (SELECT id AS zone_id, city FROM cities ORDER BY id LIMIT 1) WHERE NOT located
),
stored AS (SELECT * FROM all_events WHERE NOT delivered),
feed AS (SELECT * FROM all_events WHERE delivered),
zoned AS (SELECT * FROM all_zoned WHERE NOT delivered),
zoned_feed AS (SELECT * FROM all_zoned WHERE delivered),
iana_zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory'
      AND (length(name) <> 3
           OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
localised AS (
    SELECT zoned.*, tz, timezone(iana_zones.name, timezone('UTC', event_time)) AS local_time
    FROM zoned LEFT JOIN city_timezones ON id = zone_id LEFT JOIN iana_zones ON iana_zones.name = tz
    WHERE event_time IS NOT NULL
),
ring_corners AS (
    SELECT area_id, tz, len(ring) AS size, generate_subscripts(ring, 1) AS place, unnest(ring) AS corner
    FROM timezone_areas
),
ring_edges AS (
    SELECT a.area_id, a.tz, a.corner.lat AS y0, a.corner.lon AS x0, b.corner.lat AS y1, b.corner.lon AS x1
    FROM ring_corners AS a JOIN ring_corners AS b ON a.area_id = b.area_id AND b.place = a.place % a.size + 1
    WHERE a.size >= 3
    QUALIFY bool_and(coalesce(isfinite(y0) AND isfinite(x0), false)) OVER (PARTITION BY a.area_id)
),
enclosing_areas AS (
    SELECT lat, lon, area_id, tz
    FROM (SELECT DISTINCT lat, lon FROM stored WHERE located)
    JOIN ring_edges ON lat BETWEEN least(y0, y1) AND greatest(y0, y1)
    GROUP BY lat, lon, area_id, tz
    HAVING count(*) FILTER ((y0 > lat) <> (y1 > lat) AND lon < x0 + (lat - y0) * (x1 - x0) / (y1 - y0)) % 2 = 1
        OR bool_or(lon BETWEEN least(x0, x1) AND greatest(x0, x1) AND (x1 - x0) * (lat - y0) = (lon - x0) * (y1 - y0))
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY area_id) = 1
),

-- The marts, once over the stored events alone and once with the feed.
mart_input AS (
    SELECT * FROM all_placed, (VALUES (false), (true)) AS scopes (with_feed) WHERE with_feed OR NOT delivered
),
kept_messages AS (
    SELECT with_feed, message_id, message_from AS user_id, date, datetime, event_time, zone_id, city, distance
    FROM mart_input
    WHERE event_type = 'message' AND message_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY with_feed, message_id
        ORDER BY distance NULLS FIRST, zone_id, date NULLS FIRST, message_from, datetime NULLS FIRST) = 1
),
city_runs AS (
    SELECT with_feed, user_id, (row_number() OVER w)::INT AS stay_no, city, date,
           lead(date) OVER w AS dt_of_city_change,
           (coalesce(lead(date) OVER w, last_date) - date)::INT AS days_in_city
    FROM (
        SELECT *, max(date) OVER (PARTITION BY with_feed, user_id) AS last_date
        FROM (
            SELECT * FROM kept_messages
            QUALIFY row_number() OVER (PARTITION BY with_feed, user_id, date, city ORDER BY message_id NULLS FIRST) = 1
        )
        QUALIFY city IS DISTINCT FROM
                lag(city) OVER (PARTITION BY with_feed, user_id ORDER BY date NULLS FIRST, message_id NULLS FIRST)
    )
    WINDOW w AS (PARTITION BY with_feed, user_id ORDER BY date NULLS FIRST, message_id NULLS FIRST)
),
user_marts AS (
    SELECT with_feed, user_id, act_city, home_city, len(travel_array) AS travel_count, travel_array, time, timezone
    FROM (
        SELECT with_feed, user_id, last(city ORDER BY place) AS act_city,
               list(city ORDER BY place) FILTER (city <> previous_city) AS travel_array,
               last(event_time ORDER BY datetime, message_id NULLS FIRST) FILTER (datetime IS NOT NULL) AS time,
               'Australia/' || last(city ORDER BY datetime, message_id NULLS FIRST) FILTER (datetime IS NOT NULL)
                   AS timezone
        FROM (
            SELECT *, row_number() OVER w AS place, lag(city) OVER w AS previous_city FROM kept_messages
            WINDOW w AS (PARTITION BY with_feed, user_id ORDER BY date NULLS FIRST, message_id NULLS FIRST)
        )
        GROUP BY with_feed, user_id
    )
    LEFT JOIN (
        SELECT with_feed, user_id, arg_max(city, stay_no) AS home_city FROM city_runs
        WHERE days_in_city >= 1 GROUP BY ALL
    ) USING (with_feed, user_id)
),
kept_events AS (
    SELECT *, message_from IS NOT NULL AND row_number() OVER (
               PARTITION BY with_feed, message_from ORDER BY date DESC NULLS LAST, message_id DESC NULLS LAST) = 1
           AS is_last
    FROM (
        SELECT * FROM mart_input WHERE located
        QUALIFY row_number() OVER (
            PARTITION BY with_feed, message_id
            ORDER BY distance, zone_id, date NULLS FIRST, event_type NULLS FIRST, message_from NULLS FIRST,
                     "user" NULLS FIRST) = 1
    )
),
zone_marts AS (
    SELECT DISTINCT with_feed, month, week, zone_id,
           count(*) FILTER (event_type = 'message') OVER w AS week_message,
           count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
           count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
           CASE WHEN date IS NOT NULL AND bool_or(is_last) OVER cell THEN count(*) FILTER (is_last) OVER w END
               AS week_user,
           count(*) FILTER (event_type = 'message') OVER m AS month_message,
           count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
           count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
           CASE WHEN date IS NOT NULL AND bool_or(is_last) OVER cell THEN count(*) FILTER (is_last) OVER m END
               AS month_user
    FROM kept_events
    WINDOW w AS (PARTITION BY with_feed, week, zone_id),
           m AS (PARTITION BY with_feed, month, zone_id),
           cell AS (PARTITION BY with_feed, month, week, zone_id)
),

-- Movement.
tracks AS (
    SELECT message_from AS user_id, date, month, week, message_id, zone_id,
           row_number() OVER (PARTITION BY message_from ORDER BY date, message_id NULLS FIRST, zone_id) AS place
    FROM zoned
    WHERE event_type = 'message' AND message_from IS NOT NULL AND date IS NOT NULL
),
stays AS (
    SELECT user_id, row_number() OVER w AS stay_no, zone_id, lag(zone_id) OVER w AS from_zone, date, month,
           (coalesce(lead(date) OVER w, last_date) - date)::INT AS days
    FROM (
        SELECT *, max(date) OVER (PARTITION BY user_id) AS last_date FROM tracks
        QUALIFY zone_id IS DISTINCT FROM lag(zone_id) OVER (PARTITION BY user_id ORDER BY place)
    )
    WINDOW w AS (PARTITION BY user_id ORDER BY place)
),
hops AS (
    SELECT *, CASE WHEN hop_no > 0 THEN
           2 * 6371 * asin(least(1, sqrt(sin(radians(lat - from_lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ^ 2))) END AS hop_km
    FROM (
        SELECT *, row_number() OVER w - 1 AS hop_no, lag(event_time) OVER w AS from_time,
               lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon
        FROM (
            SELECT DISTINCT actor AS user_id, event_time, lat, lon FROM stored
            WHERE located AND actor IS NOT NULL AND event_time IS NOT NULL
        )
        WINDOW w AS (PARTITION BY user_id ORDER BY event_time, lat, lon)
    )
),

-- Users and their ties, once over the stored events alone and once with the feed.
social_input AS (
    SELECT * FROM all_events, (VALUES (false), (true)) AS scopes (with_feed) WHERE with_feed OR NOT delivered
),
all_last_messages AS (
    SELECT * FROM (
        SELECT with_feed, message_from AS user_id, date, message_id,
               CASE WHEN located THEN lat END AS lat, CASE WHEN located THEN lon END AS lon
        FROM social_input
        WHERE event_type = 'message' AND message_from IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY with_feed, user_id
        ORDER BY date DESC NULLS LAST, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
),
all_memberships AS (
    SELECT with_feed, "user" AS user_id, channel_id, count(*) AS times_joined FROM social_input
    WHERE "user" IS NOT NULL AND channel_id IS NOT NULL GROUP BY ALL
),
all_letters AS (
    SELECT DISTINCT with_feed, message_from AS user_left, message_to AS user_right FROM social_input
    WHERE event_type = 'message' AND message_from <> message_to
),
all_in_touch AS (SELECT * FROM all_letters UNION SELECT with_feed, user_right, user_left FROM all_letters),
all_distances AS NOT MATERIALIZED (
    SELECT a.with_feed, a.user_id AS user_left, b.user_id AS user_right,
           2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS distance_km
    FROM all_last_messages AS a JOIN all_last_messages AS b ON a.with_feed = b.with_feed AND a.user_id <> b.user_id
    WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
),
all_co_members AS (
    SELECT with_feed, a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
           sum(a.times_joined * b.times_joined)::BIGINT AS join_pairs
    FROM all_memberships AS a JOIN all_memberships AS b USING (with_feed, channel_id)
    WHERE a.user_id <> b.user_id GROUP BY ALL
),
all_suggestions AS (
    SELECT * FROM all_co_members
    JOIN all_distances USING (with_feed, user_left, user_right)
    ANTI JOIN all_in_touch USING (with_feed, user_left, user_right)
    WHERE distance_km <= 1
),
positions AS (
    SELECT user_id, lat, lon FROM all_last_messages WHERE NOT with_feed AND lat IS NOT NULL
),
zoned_positions AS (SELECT * FROM positions JOIN nearest_cities USING (lat, lon)),
memberships AS (SELECT * EXCLUDE (with_feed) FROM all_memberships WHERE NOT with_feed),
-- The pair tables below hold both directions, except `letters`, which runs from sender to recipient.
letters AS (SELECT * EXCLUDE (with_feed) FROM all_letters WHERE NOT with_feed),
in_touch AS (SELECT * EXCLUDE (with_feed) FROM all_in_touch WHERE NOT with_feed),
contacts AS (SELECT * FROM letters INTERSECT SELECT user_right, user_left FROM letters),
distances AS NOT MATERIALIZED (SELECT * EXCLUDE (with_feed) FROM all_distances WHERE NOT with_feed),
co_members AS (SELECT * EXCLUDE (with_feed) FROM all_co_members WHERE NOT with_feed),
suggestions AS (SELECT * EXCLUDE (with_feed) FROM all_suggestions WHERE NOT with_feed),
messaging_users AS (
    SELECT DISTINCT user_id
    FROM (SELECT unnest([message_from, message_to]) AS user_id FROM stored WHERE event_type = 'message')
    WHERE user_id IS NOT NULL
),

-- Delivered place files, one row per record.
place_records AS (
    SELECT file_name, line_no::INT AS line_no,
           CASE WHEN len(fields) = 4 THEN fields[1] END AS id,
           CASE WHEN len(fields) = 4 THEN fields[2] END AS city,
           TRY_CAST(replace(fields[3], ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(fields[4], ',', '.') AS DOUBLE) AS lng,
           CASE WHEN len(fields) <> 4 THEN 'field_count'
                WHEN fields[1] IS NULL THEN 'no_id'
                WHEN NOT coalesce(regexp_full_match(fields[3], '-?[0-9]+([.,][0-9]+)?')
                                  AND regexp_full_match(fields[4], '-?[0-9]+([.,][0-9]+)?'), false) THEN 'bad_number'
                WHEN abs(lat) <= 90 AND abs(lng) <= 180 THEN 'ok'
                ELSE 'out_of_range' END AS status
    FROM (
        SELECT *, list_transform(string_split(line, ';'), lambda field: nullif(trim(field, ' '), '')) AS fields
        FROM (
            SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM place_files)
        )
        WHERE line_no > 1 AND line <> ''
    )
)
