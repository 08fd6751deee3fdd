SELECT fetched_at::DATE AS day, source_key, count(*) AS n_docs, count(*) FILTER (NOT is_storable) AS n_rejected,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late,
       coalesce(sum(n_connections) FILTER (is_storable), 0)::BIGINT AS n_connections
FROM (SELECT DISTINCT source_file, pos, source_key, fetched_at, landed_at, is_storable FROM waiting_docs)
LEFT JOIN (
    SELECT source_file, pos, count(DISTINCT child_pos) AS n_connections FROM waiting_connections GROUP BY ALL
) USING (source_file, pos)
GROUP BY ALL
