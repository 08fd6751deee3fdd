SELECT title, min(poi_uuid) AS poi_uuid, count(*) AS n_sites FROM stored_pois WHERE title IS NOT NULL GROUP BY title
