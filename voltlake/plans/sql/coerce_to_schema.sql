SELECT row_no, poi_uuid, as_bigint(connection_id) AS connection_id, connection_type, as_double(power_kw) AS power_kw,
       as_int(voltage) AS voltage, as_int(amperage) AS amperage, raw_json
FROM staged_connections
