WITH RECURSIVE
near AS (SELECT user_left, user_right FROM distances WHERE distance_km <= 0.5),
cores AS (SELECT user_left AS user_id FROM near GROUP BY ALL HAVING count(*) >= 3),
-- Labels pass from core users to all their neighbours, and no further from those that are not core.
reached (user_id, label) AS (
    SELECT user_id, user_id FROM cores
    UNION
    SELECT user_right, label FROM reached JOIN cores USING (user_id) JOIN near ON user_left = user_id
),
labels AS (SELECT user_id, min(label) AS hotspot_id FROM reached GROUP BY ALL)
SELECT user_id,
       CASE WHEN user_id IN (FROM cores) THEN 'core' WHEN hotspot_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       hotspot_id,
       nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM positions LEFT JOIN labels USING (user_id)
