SELECT m.feed_id AS message_feed_id, r.feed_id AS reaction_feed_id, message_id, m.message_from AS sender,
       r."user" AS reactor, date_diff('second', m.event_time, r.event_time) AS delay_seconds,
       CASE WHEN m.located AND r.located THEN
           2 * 6371 * asin(least(1, sqrt(sin(radians(m.lat - r.lat) / 2) ^ 2
               + cos(radians(m.lat)) * cos(radians(r.lat)) * sin(radians(m.lon - r.lon) / 2) ^ 2))) END AS distance_km
FROM feed AS m JOIN feed AS r USING (message_id)
WHERE m.event_type = 'message' AND r.event_type = 'reaction' AND delay_seconds BETWEEN 0 AND 86400
