SELECT * FROM stored_pois WHERE poi_uuid IN (SELECT poi_uuid FROM stored_connections)
