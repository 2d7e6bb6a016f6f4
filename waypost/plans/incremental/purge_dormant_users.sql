WITH dormant AS (
    SELECT actor FROM all_events WHERE actor IS NOT NULL
    GROUP BY actor HAVING NOT bool_or(delivered) AND max(date) < DATE '2024-01-22'
),
judged AS (
    SELECT nullif(event_type, '') AS event_type, date,
           coalesce(actor IN (FROM dormant), false) AS deleted,
           coalesce(message_to IN (FROM dormant) OR "user" IN (FROM dormant), false) AS names_one
    FROM all_events WHERE NOT delivered
)
SELECT event_type, date, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (names_one AND NOT deleted) AS rows_masked, rows_before - rows_deleted AS rows_after
FROM judged GROUP BY event_type, date
