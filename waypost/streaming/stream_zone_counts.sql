SELECT event_time::DATE AS day, zone_id,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM zoned_feed
WHERE event_type IN ('message', 'reaction', 'subscription')
  AND epoch_us(arrived_at) BETWEEN epoch_us(event_time) AND epoch_us(event_time + INTERVAL 48 HOUR)
GROUP BY ALL
