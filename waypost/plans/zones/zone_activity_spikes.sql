WITH counts AS (SELECT zone_id, date, count(*) AS events FROM zoned WHERE date IS NOT NULL GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counts),
filled AS (
    SELECT zone_id, date, coalesce(events, 0) AS event_count
    FROM (SELECT * FROM (SELECT DISTINCT zone_id FROM counts), calendar) LEFT JOIN counts USING (zone_id, date)
)
SELECT zone_id, date, event_count,
       CASE WHEN len(earlier) = 28 THEN list_avg(earlier) END AS baseline,
       CASE WHEN list_min(earlier) < list_max(earlier) THEN (event_count - baseline) / list_stddev_samp(earlier) END
           AS score
FROM (
    SELECT *, list(event_count) OVER (PARTITION BY zone_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
           AS earlier
    FROM filled
)
