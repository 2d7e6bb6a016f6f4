SELECT date, event_type, count(*) AS row_count,
       count(*) - count(DISTINCT (message_id, message_from, message_to, datetime, "user", channel_id, message, lat, lon))
           AS repeated_rows,
       count(*) FILTER (actor IS NULL) AS no_actor,
       count(*) FILTER (message_id IS NULL) AS no_message_id,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_coordinates,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND NOT located) AS bad_coordinates,
       count(*) FILTER (datetime IS NULL) AS no_datetime,
       count(*) FILTER (datetime IS NOT NULL AND event_time IS NULL) AS bad_datetime,
       count(*) FILTER (event_time::DATE <> date) AS other_day
FROM stored
GROUP BY date, event_type
