WITH refused AS (
    SELECT DISTINCT file_name, page_no FROM read_texts WHERE feed = 'file' AND poi_uuid IS NOT NULL AND NOT is_storable
), copies AS (
    SELECT file_name, page_no, modified_at, pos, 0 AS child_pos, poi_uuid, NULL AS connection_id, canonical(j) AS content
    FROM read_texts WHERE feed = 'file' AND is_storable
    UNION ALL
    SELECT file_name, page_no, modified_at, pos, child_pos, poi_uuid, connection_id, canonical(element)
    FROM read_elements WHERE feed = 'file' AND connection_id IS NOT NULL
), firsts AS (
    SELECT * FROM copies ANTI JOIN refused USING (file_name, page_no)
    QUALIFY row_number() OVER (PARTITION BY file_name, page_no, poi_uuid, connection_id ORDER BY pos, child_pos) = 1
), loads AS (
    SELECT file_name, page_no, connection_id IS NULL AS is_site,
           content IS DISTINCT FROM lag(content) OVER (
               PARTITION BY poi_uuid, connection_id ORDER BY modified_at, file_name, page_no) AS affected
    FROM firsts
)
SELECT file_name, page_no,
       CASE WHEN status <> 'ok' THEN status WHEN r.file_name IS NULL THEN 'loaded' ELSE 'refused' END AS status,
       n_docs,
       count(*) FILTER (is_site) AS pois_attempted,
       count(*) FILTER (is_site AND affected) AS pois_affected,
       count(*) FILTER (NOT is_site) AS connections_attempted,
       count(*) FILTER (NOT is_site AND affected) AS connections_affected
FROM zone_files LEFT JOIN refused r USING (file_name, page_no) LEFT JOIN loads USING (file_name, page_no)
GROUP BY ALL
