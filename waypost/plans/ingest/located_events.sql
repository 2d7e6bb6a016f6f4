SELECT date, "user", event_type, message_id, message_from, radians(lat) AS msg_lat_rad, radians(lon) AS msg_lng_rad
FROM stored
WHERE located
