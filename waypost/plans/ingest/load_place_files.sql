SELECT file_name, line_no, id, city,
       CASE WHEN status = 'ok' THEN radians(lat) END AS lat_rad,
       CASE WHEN status = 'ok' THEN radians(lng) END AS lng_rad,
       status
FROM place_records
