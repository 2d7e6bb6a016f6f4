SELECT zone_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour,
       count(*) AS event_count, count(DISTINCT actor) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM localised
WHERE local_time IS NOT NULL
GROUP BY 1, 2, 3
