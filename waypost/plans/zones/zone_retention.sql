WITH cohorts AS (
    SELECT user_id, zone_id, week AS cohort_week, count(*) OVER (PARTITION BY zone_id, week) AS cohort_size
    FROM tracks WHERE place = 1
)
SELECT cohorts.zone_id, cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (tracks.zone_id = cohorts.zone_id) AS active_in_zone,
       active_users / cohort_size AS retention
FROM tracks JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3, 4
