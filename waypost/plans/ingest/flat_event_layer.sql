SELECT event_type, date, message_id, message_from, message_to, "user" AS user_id,
       channel_id AS subscription_channel, event_time,
       CASE WHEN located THEN radians(lat) END AS lat_rad,
       CASE WHEN located THEN radians(lon) END AS lng_rad,
       CASE WHEN event_type IS NULL OR event_type = '' THEN 'no_type'
            WHEN date IS NULL THEN 'no_date'
            WHEN actor IS NULL THEN 'no_actor'
            WHEN NOT located AND (lat IS NOT NULL OR lon IS NOT NULL) THEN 'bad_coordinates'
            ELSE 'ok' END AS status
FROM stored
