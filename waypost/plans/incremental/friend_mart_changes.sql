WITH changes AS (
    SELECT user_left, user_right, bool_or(with_feed) AS added FROM all_suggestions
    WHERE user_left < user_right GROUP BY ALL HAVING count(*) = 1
),
unlocated AS (SELECT user_id FROM all_last_messages WHERE with_feed AND lat IS NULL)
SELECT user_left, user_right, if(added, 'added', 'removed') AS change,
       CASE WHEN added THEN NULL
            WHEN with_feed THEN 'wrote'
            WHEN user_left IN (FROM unlocated) OR user_right IN (FROM unlocated) THEN 'unlocated'
            ELSE 'moved' END AS reason
FROM changes LEFT JOIN (SELECT * FROM all_in_touch WHERE with_feed) USING (user_left, user_right)
