WITH kept AS (
    SELECT * FROM read_texts WHERE feed = 'stored' AND poi_uuid IS NOT NULL
), listed AS (
    SELECT DISTINCT stored_uuid AS poi_uuid, connection_id
    FROM read_elements WHERE feed = 'stored' AND connection_id IS NOT NULL
)
SELECT poi_uuid, 'no_document' AS problem, 1::BIGINT AS n
FROM stored_pois WHERE poi_uuid NOT IN (SELECT stored_uuid FROM kept)
UNION ALL
SELECT * FROM (
    SELECT p.poi_uuid,
           unnest([CASE WHEN p.poi_uuid IS DISTINCT FROM k.poi_uuid THEN 'poi_uuid' END,
                   CASE WHEN p.country_code IS DISTINCT FROM k.country_code THEN 'country_code' END,
                   CASE WHEN p.title IS DISTINCT FROM k.title THEN 'title' END,
                   CASE WHEN p.latitude IS DISTINCT FROM k.latitude THEN 'latitude' END,
                   CASE WHEN p.longitude IS DISTINCT FROM k.longitude THEN 'longitude' END]) AS problem,
           1
    FROM stored_pois p JOIN kept k ON k.stored_uuid = p.poi_uuid)
WHERE problem IS NOT NULL
UNION ALL
SELECT poi_uuid, 'connection_missing', count(*)
FROM listed ANTI JOIN stored_connections USING (poi_uuid, connection_id)
GROUP BY poi_uuid
UNION ALL
SELECT poi_uuid, 'connection_extra', count(*)
FROM stored_connections ANTI JOIN listed USING (poi_uuid, connection_id)
WHERE poi_uuid IN (SELECT stored_uuid FROM kept)
GROUP BY poi_uuid
