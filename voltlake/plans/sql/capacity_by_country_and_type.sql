SELECT ['country_type', 'country', 'type', 'total'][grouping(country_code, connection_type) + 1] AS level,
       country_code, connection_type, count(*) AS n_connections, count(DISTINCT poi_uuid) AS n_sites,
       fsum(power_kw) FILTER (isfinite(power_kw)) AS total_kw, max(power_kw) FILTER (isfinite(power_kw)) AS max_kw
FROM stored_connections JOIN stored_pois USING (poi_uuid)
GROUP BY CUBE (country_code, connection_type)
HAVING count(*) > 0
