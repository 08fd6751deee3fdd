SELECT poi_uuid, title, country, latitude, longitude, n_connections FROM panels
