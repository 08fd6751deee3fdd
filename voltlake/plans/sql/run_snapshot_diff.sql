WITH snapshots AS (
    SELECT source_key, run_no, poi_uuid, canonical(j) AS content
    FROM waiting_docs
    WHERE poi_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_key, run_no, poi_uuid ORDER BY source_file, pos) = 1
), downloads AS (
    SELECT *, lag(run_no) OVER (PARTITION BY source_key ORDER BY run_no) AS previous_run
    FROM (SELECT DISTINCT source_key, run_no FROM site_docs)
), earlier AS (
    SELECT d.source_key, d.run_no, poi_uuid, content AS old_content
    FROM downloads d JOIN snapshots s ON s.source_key = d.source_key AND s.run_no = d.previous_run
)
SELECT source_key, run_no, previous_run,
       count(content) FILTER (old_content IS NULL) AS n_added,
       count(old_content) FILTER (content IS NULL) AS n_removed,
       count(*) FILTER (content <> old_content) AS n_changed,
       count(*) FILTER (content = old_content) AS n_same
FROM downloads
LEFT JOIN (SELECT * FROM snapshots FULL JOIN earlier USING (source_key, run_no, poi_uuid)) USING (source_key, run_no)
GROUP BY ALL
