SELECT poi_uuid, connection_id, run_no, lag(run_no) OVER runs AS previous_run, lag(power_kw) OVER runs AS old_kw,
       power_kw AS new_kw
FROM run_connections
WINDOW runs AS (PARTITION BY poi_uuid, connection_id ORDER BY run_no)
QUALIFY previous_run IS NOT NULL AND old_kw IS DISTINCT FROM new_kw
