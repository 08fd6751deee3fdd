SELECT row_no, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage,
       to_json(struct_pack(quantity, current_type, tags, comments))::VARCHAR AS raw_json
FROM staged_connections
