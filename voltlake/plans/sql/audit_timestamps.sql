WITH loads AS (
    SELECT poi_uuid, run_no, load_time
    FROM run_sites JOIN (SELECT run_no, max(landed_at) AS load_time FROM site_docs GROUP BY run_no) USING (run_no)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY poi_uuid ORDER BY run_no)
)
SELECT poi_uuid, arg_min(load_time, run_no) AS created_at, arg_max(load_time, run_no) AS updated_at,
       count(*) - 1 AS n_updates
FROM loads
GROUP BY poi_uuid
