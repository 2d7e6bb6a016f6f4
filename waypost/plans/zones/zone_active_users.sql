WITH presence AS (SELECT DISTINCT zone_id, date, actor FROM zoned WHERE date IS NOT NULL AND actor IS NOT NULL)
SELECT days.zone_id, days.date,
       count(DISTINCT actor) FILTER (seen.date = days.date) AS users_1d,
       count(DISTINCT actor) FILTER (seen.date > days.date - 7) AS users_7d,
       count(DISTINCT actor) AS users_28d
FROM (SELECT DISTINCT zone_id, date FROM presence) AS days
JOIN presence AS seen ON seen.zone_id = days.zone_id AND seen.date BETWEEN days.date - 27 AND days.date
GROUP BY ALL
