WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY poi_uuid ORDER BY run_no) AS starts
    FROM run_sites
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY poi_uuid ORDER BY run_no)::INT AS version FROM marked
)
SELECT poi_uuid, version, min(run_no) AS from_run,
       lead(min(run_no)) OVER (PARTITION BY poi_uuid ORDER BY version) AS to_run,
       count(*)::INT AS n_runs, country_code, title, latitude, longitude
FROM numbered
GROUP BY poi_uuid, version, country_code, title, latitude, longitude
