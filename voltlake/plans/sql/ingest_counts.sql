SELECT grouping(source_key) = 1 AS is_total, source_key,
       count(*) FILTER (is_document) AS n_docs,
       count(poi_uuid) FILTER (is_document) AS n_pois,
       count(*) FILTER (NOT is_document) AS n_connections
FROM (
    SELECT source_key, poi_uuid, true AS is_document FROM waiting_docs
    UNION ALL
    SELECT source_key, poi_uuid, false FROM waiting_connections)
GROUP BY ROLLUP (source_key)
