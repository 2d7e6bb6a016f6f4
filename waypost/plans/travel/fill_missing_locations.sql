WITH gaps AS (
    SELECT row_number() OVER () AS row_no, actor, message_id, event_time FROM stored
    WHERE NOT located AND actor IS NOT NULL AND event_time IS NOT NULL
)
SELECT gaps.actor AS user_id, gaps.message_id, gaps.event_time, lat, lon, zone_id,
       date_diff('second', gaps.event_time, donor.event_time) AS gap_seconds
FROM gaps
LEFT JOIN (SELECT * FROM stored LEFT JOIN nearest_cities USING (lat, lon) WHERE located) AS donor
    ON donor.actor = gaps.actor AND abs(date_diff('second', gaps.event_time, donor.event_time)) <= 86400
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(gap_seconds), gap_seconds, lat, lon) = 1
