SELECT event_type, date, message_id, actor AS user_id, e.lon AS lat, e.lat AS lon, nearest.id AS zone_id
FROM (SELECT * FROM stored WHERE NOT located AND abs(lon) <= 90 AND abs(lat) <= 180) AS e, LATERAL (
    SELECT c.id, 2 * 6371 * asin(least(1, sqrt(sin(radians(e.lon - c.lat) / 2) ^ 2
               + cos(radians(e.lon)) * cos(radians(c.lat)) * sin(radians(e.lat - c.lon) / 2) ^ 2))) AS km
    FROM cities AS c ORDER BY round(km, 9), c.id LIMIT 1
) AS nearest
WHERE nearest.km <= 100
