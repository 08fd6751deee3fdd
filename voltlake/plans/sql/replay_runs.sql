WITH loads AS (
    SELECT run_no, 'pois' AS table_name, content,
           lag(content) OVER (PARTITION BY poi_uuid ORDER BY run_no) AS earlier,
           (SELECT bool_or(o.content IS NOT DISTINCT FROM n.content) FROM old_sites o
            WHERE o.poi_uuid = n.poi_uuid) AS as_stored
    FROM run_sites n
    UNION ALL
    SELECT run_no, 'connections', content,
           lag(content) OVER (PARTITION BY poi_uuid, connection_id ORDER BY run_no),
           (SELECT bool_or(o.content IS NOT DISTINCT FROM n.content) FROM old_connections o
            WHERE o.poi_uuid = n.poi_uuid AND o.connection_id = n.connection_id)
    FROM run_connections n
), counts AS (
    SELECT run_no, table_name, count(content) AS attempted,
           count(content) FILTER (earlier IS NULL AND as_stored IS NULL) AS inserted,
           count(content) FILTER (coalesce(earlier = content, as_stored)) AS skipped
    FROM (SELECT DISTINCT run_no, unnest(['pois', 'connections']) AS table_name FROM site_docs)
    LEFT JOIN loads USING (run_no, table_name)
    GROUP BY run_no, table_name
)
SELECT run_no, table_name, attempted, inserted, attempted - inserted - skipped AS updated,
       attempted - skipped AS affected, skipped
FROM counts
