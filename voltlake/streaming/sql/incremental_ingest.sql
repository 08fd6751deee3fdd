WITH all_sites AS (
    SELECT poi_uuid, country_code, title, latitude, longitude, run_no FROM newest_sites
    UNION ALL
    SELECT poi_uuid, country_code, title, latitude, longitude, NULL
    FROM stored_pois ANTI JOIN newest_sites USING (poi_uuid)
), all_connections AS (
    SELECT poi_uuid FROM stored_connections
    UNION ALL
    SELECT poi_uuid FROM newest_connections ANTI JOIN stored_connections USING (poi_uuid, connection_id)
)
SELECT *, (SELECT count(*) FROM all_connections c WHERE c.poi_uuid = s.poi_uuid) AS n_connections FROM all_sites s
