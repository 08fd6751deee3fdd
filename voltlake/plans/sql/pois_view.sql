SELECT poi_uuid, title, country_code AS country, latitude, longitude FROM stored_pois
