WITH keys AS (SELECT poi_uuid, as_bigint(connection_id) AS id FROM staged_connections)
SELECT 'site_key_null' AS rule, poi_uuid, NULL::BIGINT AS connection_id, count(*) AS n
FROM staged_pois WHERE poi_uuid IS NULL GROUP BY poi_uuid
UNION ALL
SELECT 'site_key_repeated', poi_uuid, NULL, count(*)
FROM staged_pois WHERE poi_uuid IS NOT NULL GROUP BY poi_uuid HAVING count(*) > 1
UNION ALL
SELECT 'country_too_long', poi_uuid, NULL, count(*)
FROM staged_pois WHERE length(country_code) > 2 GROUP BY poi_uuid
UNION ALL
SELECT 'connection_site_null', poi_uuid, id, count(*)
FROM keys WHERE poi_uuid IS NULL GROUP BY poi_uuid, id
UNION ALL
SELECT 'connection_key_repeated', poi_uuid, id, count(*)
FROM keys WHERE poi_uuid IS NOT NULL AND id IS NOT NULL GROUP BY poi_uuid, id HAVING count(*) > 1
