WITH counted AS (
    SELECT month, week, zone_id, event_type, false AS registers FROM zoned WHERE date IS NOT NULL
    UNION ALL
    SELECT month, week, zone_id, NULL, true FROM tracks WHERE place = 1
)
SELECT DISTINCT month, week, zone_id,
       count(*) FILTER (event_type = 'message') OVER w AS week_message,
       count(*) FILTER (event_type = 'reaction') OVER w AS week_reaction,
       count(*) FILTER (event_type = 'subscription') OVER w AS week_subscription,
       count(*) FILTER (registers) OVER w AS week_user,
       count(*) FILTER (event_type = 'message') OVER m AS month_message,
       count(*) FILTER (event_type = 'reaction') OVER m AS month_reaction,
       count(*) FILTER (event_type = 'subscription') OVER m AS month_subscription,
       count(*) FILTER (registers) OVER m AS month_user
FROM counted
WINDOW w AS (PARTITION BY week, zone_id), m AS (PARTITION BY month, zone_id)
