SELECT poi_uuid, country AS country_code, title,
       (SELECT max(run_no) FROM waiting_docs d WHERE d.poi_uuid = p.poi_uuid) AS last_seen_run, n_connections
FROM panels p
ANTI JOIN (
    SELECT poi_uuid FROM waiting_docs QUALIFY run_no = max(run_no) OVER (PARTITION BY source_key)
) USING (poi_uuid)
WHERE country IN (SELECT source_key FROM site_docs)
