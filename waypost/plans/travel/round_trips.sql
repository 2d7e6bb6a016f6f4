WITH bases AS (
    SELECT user_id, zone_id FROM tracks GROUP BY user_id, zone_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT date) DESC, zone_id) = 1
),
trips AS (
    SELECT user_id, (row_number() OVER w)::INT AS trip_no, zone_id AS base_zone, lead(date) OVER w AS back_on,
           range(stay_no + 1, lead(stay_no) OVER w) AS stay_numbers
    FROM stays JOIN bases USING (user_id, zone_id)
    WINDOW w AS (PARTITION BY user_id ORDER BY stay_no)
)
SELECT user_id, trip_no, base_zone, min(date) AS left_on, back_on, list(zone_id ORDER BY stay_no) AS route
FROM (SELECT *, unnest(stay_numbers) AS stay_no FROM trips) JOIN stays USING (user_id, stay_no)
GROUP BY ALL
