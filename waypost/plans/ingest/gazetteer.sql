SELECT id, city, radians(lat) AS lat_rad, radians(lon) AS lng_rad FROM usable_places WHERE list = 'localities'
