SELECT message_from AS user_id, count(*) AS travel_count, list(city ORDER BY place) AS travel_array,
       max(date) AS last_move_on
FROM (
    SELECT *, row_number() OVER w AS place, lag(city) OVER w AS previous_city
    FROM zoned_feed
    WHERE event_type = 'message' AND message_from IS NOT NULL AND date IS NOT NULL
    WINDOW w AS (PARTITION BY message_from ORDER BY date, message_id NULLS FIRST, city)
)
WHERE city <> previous_city
GROUP BY ALL
