SELECT country AS country_code, count(*) AS n_sites,
       count(*) FILTER (coalesce(title, '') = '') AS n_untitled,
       count(*) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE) AS n_unlocated,
       count(*) FILTER (latitude = 0 AND longitude = 0) AS n_at_origin,
       count(*) FILTER (n_connections = 0) AS n_childless,
       sum(n_connections)::BIGINT AS n_connections,
       sum((SELECT count(*) FROM stored_connections c
            WHERE c.poi_uuid = p.poi_uuid AND (isfinite(power_kw) AND power_kw > 0) IS NOT TRUE))::BIGINT
           AS n_without_power
FROM panels p
GROUP BY country
