WITH shifts AS (
    SELECT actor, zone_id, local_time::DATE AS local_date,
           CASE WHEN hour(local_time) >= 20 OR hour(local_time) <= 5 THEN 'night'
                WHEN hour(local_time) BETWEEN 9 AND 16 AND isodow(local_time) <= 5 THEN 'work' END AS shift
    FROM localised
),
favourites AS (
    SELECT actor, shift, zone_id FROM shifts GROUP BY actor, shift, zone_id
    QUALIFY row_number() OVER (PARTITION BY actor, shift ORDER BY count(DISTINCT local_date) DESC, zone_id) = 1
)
SELECT night.zone_id AS night_zone, daytime.zone_id AS work_zone, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY night.zone_id) AS share
FROM favourites AS night JOIN favourites AS daytime USING (actor)
WHERE night.shift = 'night' AND daytime.shift = 'work'
GROUP BY 1, 2
