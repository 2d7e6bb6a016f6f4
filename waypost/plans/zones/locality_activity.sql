WITH taken AS (SELECT * FROM stored WHERE located AND date IS NOT NULL),
measured AS NOT MATERIALIZED (
    SELECT p.lat, p.lon, l.id,
           2 * 6371 * asin(least(1, sqrt(sin(radians(p.lat - l.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(l.lat)) * sin(radians(p.lon - l.lon) / 2) ^ 2))) AS km
    FROM (SELECT DISTINCT lat, lon FROM taken) AS p, (SELECT * FROM usable_places WHERE list = 'localities') AS l
),
nearest AS (
    SELECT lat, lon, min(id) AS locality_id, arg_min(km, id) AS km
    FROM measured JOIN (SELECT lat, lon, min(km) AS least_km FROM measured GROUP BY ALL) USING (lat, lon)
    WHERE km <= least_km + 1e-9
    GROUP BY lat, lon
)
SELECT locality_id, month, count(*) AS event_count, count(DISTINCT actor) AS user_count,
       avg(km) AS mean_km, max(km) AS max_km
FROM taken JOIN nearest USING (lat, lon)
GROUP BY ALL
