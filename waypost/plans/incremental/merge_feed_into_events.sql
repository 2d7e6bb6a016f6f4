WITH contents AS (
    SELECT delivered, nullif(event_type, '') AS event_type, date, lat, lon,
           message_id, message_from, message_to, datetime, "user", channel_id, message
    FROM all_events
),
before AS (SELECT * EXCLUDE (delivered) FROM contents WHERE NOT delivered),
deliveries AS (SELECT * EXCLUDE (delivered) FROM contents WHERE delivered)
SELECT event_type, date,
       count(*) FILTER (stage = 'before') AS rows_before,
       count(*) FILTER (stage = 'added') AS rows_added,
       count(*) FILTER (stage = 'delivered') - rows_added AS rows_skipped,
       rows_before + rows_added AS rows_after
FROM (
    SELECT 'before' AS stage, * FROM before
    UNION ALL SELECT 'delivered', * FROM deliveries
    UNION ALL SELECT 'added', * FROM (FROM deliveries EXCEPT FROM before)
)
GROUP BY event_type, date
