SELECT poi_uuid, country_code, title, latitude, longitude, 'source' AS origin,
       (SELECT count(DISTINCT connection_id) FROM waiting_connections c
        WHERE c.source_file = n.source_file AND c.pos = n.pos) AS n_connections
FROM newest_sites n
WHERE NOT EXISTS (SELECT 1 FROM poi_deletes d WHERE d.poi_uuid = n.poi_uuid AND d.requested_at >= n.fetched_at)
UNION ALL
SELECT poi_uuid, country, title, latitude, longitude, 'stored', n_connections
FROM panels ANTI JOIN newest_sites USING (poi_uuid) ANTI JOIN poi_deletes USING (poi_uuid)
