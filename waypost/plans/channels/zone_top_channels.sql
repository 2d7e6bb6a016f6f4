WITH counted AS (SELECT * FROM memberships JOIN zoned_positions USING (user_id))
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY members DESC, channel_id))::INT AS rank,
       channel_id, members,
       (members / zone_users) / (channel_users / (SELECT count(DISTINCT user_id) FROM counted)) AS lift
FROM (SELECT zone_id, channel_id, count(*) AS members FROM counted GROUP BY ALL)
JOIN (SELECT zone_id, count(DISTINCT user_id) AS zone_users FROM counted GROUP BY ALL) USING (zone_id)
JOIN (SELECT channel_id, count(*) AS channel_users FROM counted GROUP BY ALL) USING (channel_id)
QUALIFY rank <= 10
