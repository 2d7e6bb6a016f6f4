SELECT arrived_at::DATE AS arrival_day, event_type, count(*) AS deliveries,
       count(*) FILTER (delay IS NULL) AS no_time,
       count(*) FILTER (delay < 0) AS from_future,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS within_hour,
       count(*) FILTER (delay > 3600 AND delay <= 48 * 3600) AS within_two_days,
       count(*) FILTER (delay > 48 * 3600) AS later
FROM (SELECT *, epoch(arrived_at::TIMESTAMP - event_time) AS delay FROM feed)
GROUP BY ALL
