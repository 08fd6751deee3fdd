SELECT DISTINCT visit_id, visited_at, poi_uuid, p.poi_uuid IS NOT NULL AS found, title, country, n_connections
FROM page_visits LEFT JOIN panels p USING (poi_uuid)
WHERE poi_uuid IS NOT NULL
