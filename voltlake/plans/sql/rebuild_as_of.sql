WITH landed AS (
    SELECT poi_uuid, country_code, title, latitude, longitude, run_no
    FROM waiting_docs
    WHERE is_storable AND landed_at <= TIMESTAMP '2025-03-25'
    QUALIFY row_number() OVER (PARTITION BY poi_uuid ORDER BY run_no DESC, source_file, pos) = 1
), past AS (
    SELECT * FROM landed
    UNION ALL
    SELECT poi_uuid, country_code, title, latitude, longitude, NULL FROM stored_pois ANTI JOIN landed USING (poi_uuid)
)
SELECT p.*,
       n.poi_uuid IS NOT NULL
       AND (p.country_code, p.title, p.latitude, p.longitude)
           IS DISTINCT FROM (n.country_code, n.title, n.latitude, n.longitude) AS changed_since
FROM past p LEFT JOIN newest_sites n USING (poi_uuid)
