SELECT user_id, date AS moved_on, lag(zone_id) OVER w AS from_zone, zone_id AS to_zone,
       lag(days) OVER w AS days_before, days AS days_after
FROM stays
WHERE days >= 28
WINDOW w AS (PARTITION BY user_id ORDER BY stay_no)
QUALIFY lag(zone_id) OVER w <> zone_id
