SELECT nullif(event_type, '') AS event_type, date, message_id, actor AS user_id, datetime, lat, lon, zone_id
FROM (SELECT DISTINCT * EXCLUDE (feed_id, arrived_at) FROM zoned_feed)
