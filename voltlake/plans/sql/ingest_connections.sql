SELECT coalesce(o.id, (SELECT coalesce(max(id), 0) FROM stored_connections)
                      + row_number() OVER (PARTITION BY o.id IS NULL ORDER BY poi_uuid, connection_id)) AS id,
       o.id AS stored_id, poi_uuid, connection_id, n.connection_type, n.power_kw, n.voltage, n.amperage,
       n.content AS raw_json, if(o.id IS NULL, 'inserted', 'updated') AS action
FROM newest_connections n LEFT JOIN old_connections o USING (poi_uuid, connection_id)
WHERE n.content IS DISTINCT FROM o.content
UNION ALL
SELECT o.id, o.id, poi_uuid, connection_id, o.connection_type, o.power_kw, o.voltage, o.amperage, o.raw_json,
       if(n.poi_uuid IS NULL, 'retained', 'skipped')
FROM old_connections o LEFT JOIN newest_connections n USING (poi_uuid, connection_id)
WHERE n.poi_uuid IS NULL OR n.content = o.content
