SELECT message_id, message_from AS user_id, date, datetime, radians(lat) AS msg_lat_rad, radians(lon) AS msg_lng_rad
FROM stored
WHERE event_type = 'message' AND message_from IS NOT NULL
