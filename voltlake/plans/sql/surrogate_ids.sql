SELECT id, poi_uuid, connection_id, false AS is_new FROM stored_connections
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_connections) + row_number() OVER (ORDER BY poi_uuid, connection_id),
       poi_uuid, connection_id, true
FROM newest_connections ANTI JOIN stored_connections USING (poi_uuid, connection_id)
