SELECT poi_uuid, n.country_code, n.title, n.latitude, n.longitude, n.doc AS raw_json,
       if(o.poi_uuid IS NULL, TIMESTAMP '2025-05-01', o.created_at) AS created_at,
       if(o.poi_uuid IS NULL, TIMESTAMP '2025-05-01', o.updated_at) AS updated_at,
       if(o.poi_uuid IS NULL, 'inserted', 'updated') AS action
FROM newest_sites n LEFT JOIN old_sites o USING (poi_uuid)
WHERE n.content IS DISTINCT FROM o.content
UNION ALL
SELECT o.* EXCLUDE (payload_hash, content), if(n.poi_uuid IS NULL, 'retained', 'skipped')
FROM old_sites o LEFT JOIN newest_sites n USING (poi_uuid)
WHERE n.poi_uuid IS NULL OR n.content = o.content
