SELECT replace(regexp_replace(fullkey[3:], '\[[0-9]+\]', '[]', 'g'), '"', '') AS path,
       CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_type,
       count(*) AS n_values, count(DISTINCT (source_file, pos)) AS n_docs,
       min(run_no) AS first_run, max(run_no) AS last_run
FROM (SELECT DISTINCT source_file, pos, run_no, j FROM waiting_docs WHERE json_type(j) = 'OBJECT'), json_tree(j)
WHERE fullkey <> '$'
GROUP BY 1, 2
