WITH sightings AS (SELECT *, date_trunc('hour', event_time) AS hour FROM hops),
meetings AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, hour,
           2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS km
    FROM sightings AS a JOIN sightings AS b USING (hour)
    WHERE a.user_id < b.user_id
)
SELECT user_left, user_right, count(DISTINCT hour::DATE) AS days_met, count(DISTINCT hour) AS hours_met,
       min(km) AS closest_km, count(letter) > 0 AS wrote
FROM meetings LEFT JOIN (SELECT *, true AS letter FROM in_touch) USING (user_left, user_right)
WHERE km <= 0.5
GROUP BY user_left, user_right
HAVING days_met >= 2
