SELECT source_file, pos, child_pos, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage,
       canonical(element) AS raw_json
FROM waiting_connections
