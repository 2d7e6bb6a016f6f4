WITH calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM tracks),
steps AS (SELECT *, lag(zone_id) OVER (PARTITION BY user_id ORDER BY place) AS from_zone FROM tracks)
SELECT user_id, calendar.month, arg_max(zone_id, place) AS zone_id, max(date) AS last_seen,
       count(*) FILTER (steps.zone_id <> from_zone) AS travel_count
FROM steps JOIN calendar ON steps.month <= calendar.month
GROUP BY user_id, calendar.month
