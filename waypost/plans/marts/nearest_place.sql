SELECT message_id, zone_id AS city_id, city, distance
FROM all_placed
WHERE NOT delivered
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance NULLS FIRST, zone_id) = 1
