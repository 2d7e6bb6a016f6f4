SELECT zone_id, listed.tz AS city_tz, area.tz AS border_tz, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM zoned LEFT JOIN enclosing_areas AS area USING (lat, lon) LEFT JOIN city_timezones AS listed ON id = zone_id
GROUP BY zone_id, listed.tz, area.tz
QUALIFY border_tz IS NOT NULL AND border_tz IS DISTINCT FROM city_tz
