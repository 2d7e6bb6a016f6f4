SELECT now.* EXCLUDE (with_feed),
       CASE WHEN old.user_id IS NULL THEN 'inserted'
            WHEN (now.act_city, now.home_city, now.travel_array, now.time, now.timezone)
                 IS DISTINCT FROM (old.act_city, old.home_city, old.travel_array, old.time, old.timezone) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM user_marts AS now LEFT JOIN user_marts AS old ON old.user_id = now.user_id AND NOT old.with_feed
WHERE now.with_feed
