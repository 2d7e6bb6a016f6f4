WITH addressed AS (
    SELECT * FROM stored WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
)
SELECT user_left, user_right, sum(sent)::BIGINT AS sent, max(date) AS last_date
FROM (
    SELECT message_from AS user_left, message_to AS user_right, 1 AS sent, date FROM addressed
    UNION ALL
    SELECT message_to, message_from, 0, date FROM addressed
)
GROUP BY ALL
