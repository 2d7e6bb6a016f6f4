SELECT month, from_zone, zone_id AS to_zone, count(*) AS moves, count(DISTINCT user_id) AS travellers,
       2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS distance_km
FROM stays JOIN cities AS a ON a.id = from_zone JOIN cities AS b ON b.id = zone_id
GROUP BY ALL
