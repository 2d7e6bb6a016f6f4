SELECT message_id, actor AS user_id, lat, lon, area_id, tz,
       timezone(iana_zones.name, timezone('UTC', event_time)) AS local_time
FROM stored LEFT JOIN enclosing_areas USING (lat, lon) LEFT JOIN iana_zones ON iana_zones.name = tz
WHERE located
