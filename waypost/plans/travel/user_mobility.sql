WITH means AS (
    SELECT user_id, avg(cos(radians(lat)) * cos(radians(lon))) AS x, avg(cos(radians(lat)) * sin(radians(lon))) AS y,
           avg(sin(radians(lat))) AS z
    FROM hops GROUP BY ALL
),
centred AS (
    SELECT *, atan2(z, sqrt(x * x + y * y)) AS centre_lat, atan2(y, x) AS centre_lon,
           2 * 6371 * asin(least(1, sqrt(sin((radians(lat) - centre_lat) / 2) ^ 2
               + cos(radians(lat)) * cos(centre_lat) * sin((radians(lon) - centre_lon) / 2) ^ 2))) AS km
    FROM hops JOIN means USING (user_id)
)
SELECT user_id, count(*) AS points, coalesce(sum(hop_km), 0) AS total_km, coalesce(max(hop_km), 0) AS longest_hop_km,
       CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN 0
            WHEN max(sqrt(x * x + y * y + z * z)) > 1e-14 THEN sqrt(avg(km * km)) END AS gyration_km
FROM centred
GROUP BY user_id
