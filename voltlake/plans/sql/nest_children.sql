SELECT poi_uuid, title, country_code, coalesce(connections, []) AS connections
FROM stored_pois LEFT JOIN (
    SELECT poi_uuid,
           list(struct_pack(id, connection_id, connection_type, power_kw := if(isfinite(power_kw), power_kw, NULL),
                            voltage, amperage) ORDER BY id) AS connections
    FROM stored_connections
    GROUP BY poi_uuid
) USING (poi_uuid)
