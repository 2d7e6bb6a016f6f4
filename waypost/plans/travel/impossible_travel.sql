SELECT user_id, hop_no, from_time, event_time AS to_time, hop_km AS distance_km,
       hop_km / (nullif(date_diff('second', from_time, event_time), 0) / 3600) AS speed_kmh
FROM hops
WHERE hop_km > 50 AND (from_time = event_time OR speed_kmh > 1000)
