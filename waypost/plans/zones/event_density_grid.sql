SELECT k AS cells_per_degree, floor(lat * k)::INT AS cell_y, floor(lon * k)::INT AS cell_x,
       count(*) AS event_count, count(DISTINCT actor) AS user_count, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM stored, (VALUES (1), (8), (64)) AS levels (k)
WHERE located
GROUP BY ALL
