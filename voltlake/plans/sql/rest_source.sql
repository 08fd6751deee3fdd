SELECT source_key, page_no, pos, poi_uuid, CASE WHEN json_type(element) = 'OBJECT' THEN canonical(element) END AS doc
FROM answer_elements
WHERE attempt = 1 AND pos < 10 AND source_key IN (SELECT iso_code FROM countries)
