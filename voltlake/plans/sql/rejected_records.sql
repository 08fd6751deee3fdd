SELECT source_file, pos, -1 AS child_pos, poi_uuid,
       CASE WHEN j IS NULL THEN 'invalid_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            WHEN poi_uuid IS NULL THEN 'blank_uuid'
            ELSE 'country_too_long' END AS reason
FROM waiting_docs
WHERE NOT is_storable
UNION
SELECT source_file, pos, child_pos, poi_uuid,
       CASE WHEN json_type(element) <> 'OBJECT' THEN 'child_not_object'
            WHEN is_blank(element -> '$.ID') THEN 'blank_child_id'
            ELSE 'bad_child_id' END
FROM read_elements
WHERE feed = 'waiting' AND is_storable AND connection_id IS NULL
