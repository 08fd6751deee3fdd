SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
       unnest(types) AS data_type, n_rows, unnest(filled) AS n_filled
FROM (
    SELECT 'pois' AS table_name, count(*) AS n_rows,
           ['poi_uuid', 'country_code', 'title', 'latitude', 'longitude', 'raw_json', 'created_at', 'updated_at',
            'payload_hash'] AS names,
           ['string', 'string', 'string', 'double', 'double', 'string', 'timestamp_ntz', 'timestamp_ntz',
            'string'] AS types,
           [count(poi_uuid), count(country_code), count(title), count(latitude), count(longitude), count(raw_json),
            count(created_at), count(updated_at), count(payload_hash)] AS filled
    FROM stored_pois
    UNION ALL
    SELECT 'connections', count(*),
           ['id', 'poi_uuid', 'connection_id', 'connection_type', 'power_kw', 'voltage', 'amperage', 'raw_json',
            'created_at', 'updated_at', 'payload_hash'],
           ['bigint', 'string', 'bigint', 'string', 'double', 'int', 'int', 'string', 'timestamp_ntz',
            'timestamp_ntz', 'string'],
           [count(id), count(poi_uuid), count(connection_id), count(connection_type), count(power_kw), count(voltage),
            count(amperage), count(raw_json), count(created_at), count(updated_at), count(payload_hash)]
    FROM stored_connections)
