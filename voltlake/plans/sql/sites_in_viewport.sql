SELECT visit_id, count(poi_uuid) AS n_sites, coalesce(sum(n_connections), 0)::BIGINT AS n_connections,
       min(poi_uuid) AS first_poi_uuid
FROM (SELECT DISTINCT visit_id, latitude, longitude FROM page_visits) v
LEFT JOIN (SELECT * FROM panels WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) s
       ON abs(s.latitude - v.latitude) <= 0.25
      AND least(abs(s.longitude - v.longitude), 360 - abs(s.longitude - v.longitude)) <= 0.5
WHERE abs(v.latitude) <= 90 AND abs(v.longitude) <= 180 AND NOT isnan(v.latitude + v.longitude)
GROUP BY visit_id
