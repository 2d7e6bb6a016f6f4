SELECT message_from AS user_id, zone_id, event_time AS time, tz AS timezone, local_time
FROM localised
WHERE event_type = 'message' AND message_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_from ORDER BY event_time DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) = 1
