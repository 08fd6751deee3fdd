SELECT poi_uuid, title, country_code AS country, latitude, longitude
FROM stored_pois
WHERE poi_uuid IN (SELECT poi_uuid FROM page_visits)
