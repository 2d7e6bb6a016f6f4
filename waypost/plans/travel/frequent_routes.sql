WITH occurrences AS (
    SELECT start.user_id, start.stay_no, stops, string_agg(stop.zone_id, '>' ORDER BY stop.stay_no) AS route
    FROM (SELECT *, stay_no + unnest(range(stops)) AS stop_no FROM stays, (VALUES (3), (4), (5)) AS lengths (stops)) AS start
    JOIN stays AS stop ON stop.user_id = start.user_id AND stop.stay_no = start.stop_no
    GROUP BY 1, 2, 3
    HAVING count(*) = stops
)
SELECT route, stops, count(DISTINCT user_id) AS travellers, count(*) AS occurrences
FROM occurrences
GROUP BY route, stops
HAVING travellers >= 2
