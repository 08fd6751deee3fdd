SELECT poi_uuid, n_connections FROM panels
