WITH senders AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, month, home) AS from_same_home
    FROM (SELECT DISTINCT zone_id, month, user_id FROM tracks)
    LEFT JOIN (SELECT user_id, arg_max(zone_id, stay_no) AS home FROM stays WHERE days >= 1 GROUP BY ALL) USING (user_id)
)
SELECT zone_id, month,
       count(*) FILTER (home = zone_id) AS residents,
       count(*) FILTER (home <> zone_id) AS visitors,
       count(*) FILTER (home IS NULL) AS no_home,
       first(home ORDER BY from_same_home DESC, home) FILTER (home <> zone_id) AS top_origin
FROM senders
GROUP BY zone_id, month
