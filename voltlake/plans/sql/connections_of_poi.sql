SELECT id, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage
FROM stored_connections
WHERE poi_uuid IN (SELECT poi_uuid FROM page_visits)
