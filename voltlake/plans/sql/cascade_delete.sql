WITH deleted AS (SELECT poi_uuid FROM stored_pois SEMI JOIN poi_deletes USING (poi_uuid))
SELECT 'pois' AS table_name, poi_uuid, NULL::BIGINT AS id FROM stored_pois ANTI JOIN deleted USING (poi_uuid)
UNION ALL
SELECT 'connections', poi_uuid, id FROM stored_connections ANTI JOIN deleted USING (poi_uuid)
