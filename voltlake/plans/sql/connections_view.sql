SELECT id, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage,
       p.poi_uuid IS NOT NULL AS has_site, title, country_code AS country
FROM stored_connections LEFT JOIN stored_pois p USING (poi_uuid)
