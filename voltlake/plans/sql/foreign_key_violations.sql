SELECT origin, poi_uuid, count(*) AS n_rows
FROM (
    SELECT 'stored' AS origin, poi_uuid FROM stored_connections
    UNION ALL
    SELECT 'staged', poi_uuid FROM staged_connections)
WHERE poi_uuid IS NOT NULL AND poi_uuid NOT IN (SELECT poi_uuid FROM stored_pois)
GROUP BY origin, poi_uuid
