SELECT message_from AS user_id, date, message_id, lat, lon, zone_id, city AS act_city
FROM zoned_feed
WHERE event_type = 'message' AND message_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_from ORDER BY date DESC NULLS LAST, message_id DESC NULLS LAST, lat DESC, lon DESC) = 1
