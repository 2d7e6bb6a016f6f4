SELECT DISTINCT month, week, zone_id,
       count(*) OVER (PARTITION BY week, zone_id) AS week_user,
       count(*) OVER (PARTITION BY month, zone_id) AS month_user
FROM kept_events
WHERE NOT with_feed AND is_last
