WITH taken AS (
    SELECT *, (date - DATE '1970-01-01')::HUGEINT * (1::HUGEINT << 64) + message_id AS instant
    FROM zoned
    WHERE event_type = 'message' AND message_from IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL
),
sightings AS (SELECT message_from AS user_id, instant, min(zone_id) AS to_zone FROM taken GROUP BY ALL)
SELECT month, zone_id AS from_zone, to_zone, count(*) AS messages,
       count(DISTINCT (message_from, message_to)) AS user_pairs
FROM (SELECT * FROM taken WHERE message_to IS NOT NULL) AS sent
ASOF LEFT JOIN sightings ON sent.message_to = sightings.user_id AND sent.instant > sightings.instant
GROUP BY ALL
