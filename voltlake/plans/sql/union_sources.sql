SELECT 'file' AS origin, tag AS source_key, page_no, pos, poi_uuid, modified_at, NULL::INT AS attempt
FROM file_elements
WHERE tag IS NOT NULL
UNION ALL
SELECT 'call', source_key, page_no, pos, poi_uuid, NULL, attempt FROM answer_elements
