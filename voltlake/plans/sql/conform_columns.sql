SELECT row_no, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage, raw_json FROM staged_connections
