SELECT message_id, count(*) AS row_count, count(DISTINCT message_from) AS senders, count(DISTINCT date) AS dates,
       count(DISTINCT zone_id) AS zones,
       CASE WHEN senders > 1 THEN 'reused'
            WHEN count(DISTINCT (message_from, message_to, datetime, "user", channel_id, message, date, lat, lon)) = 1
                THEN 'copy'
            ELSE 'resent' END AS kind
FROM stored LEFT JOIN nearest_cities USING (lat, lon)
WHERE event_type = 'message' AND message_id IS NOT NULL
GROUP BY message_id
HAVING count(*) > 1
