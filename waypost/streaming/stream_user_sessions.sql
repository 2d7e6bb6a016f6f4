WITH times AS (
    SELECT actor AS user_id, zone_id, event_time, count(*) AS deliveries,
           event_time > lag(event_time) OVER (PARTITION BY actor, zone_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS after_gap
    FROM zoned_feed
    WHERE actor IS NOT NULL AND event_time IS NOT NULL
    GROUP BY actor, zone_id, event_time
)
SELECT user_id, zone_id, min(event_time) AS started_at, max(event_time) AS ended_at, sum(deliveries)::BIGINT AS event_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id, zone_id ORDER BY event_time) AS gaps FROM times)
GROUP BY user_id, zone_id, gaps
