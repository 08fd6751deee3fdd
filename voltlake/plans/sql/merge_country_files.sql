SELECT file_name, page_no, pos, tag, poi_uuid, canonical(tagged) AS doc
FROM (SELECT *, json_set(element, '$.country_code', to_json(tag)) AS tagged FROM file_elements)
WHERE tag IS NOT NULL AND json_type(element) = 'OBJECT'
