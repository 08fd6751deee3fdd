SELECT id, poi_uuid, connection_id,
       CASE WHEN n.run_no IS NULL OR EXISTS (
                SELECT 1 FROM run_connections r
                WHERE r.poi_uuid = c.poi_uuid AND r.connection_id = c.connection_id AND r.run_no = n.run_no)
            THEN 'kept' ELSE 'pruned' END AS action
FROM stored_connections c LEFT JOIN newest_sites n USING (poi_uuid)
