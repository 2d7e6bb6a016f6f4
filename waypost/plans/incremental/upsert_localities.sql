WITH starting AS (
    SELECT id, nullif(trim(city, ' '), '') AS city, lat, lon AS lng FROM usable_places WHERE list = 'localities'
),
latest AS (
    SELECT * FROM (FROM starting UNION ALL BY NAME FROM place_records WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
)
SELECT latest.id, latest.city, latest.lat, latest.lng, file_name AS source_file,
       CASE WHEN starting.id IS NULL THEN 'inserted'
            WHEN latest.city IS DISTINCT FROM starting.city OR latest.lat <> starting.lat OR latest.lng <> starting.lng
                THEN 'updated'
            ELSE 'unchanged' END AS change
FROM latest LEFT JOIN starting ON starting.id = latest.id
