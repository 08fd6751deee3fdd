SELECT source_file, pos, child_pos,
       as_bigint(site_id) AS "POI_ID",
       element ->> '$.ID' AS "ID",
       element ->> '$.ConnectionType.Title' AS "ConnectionType_Title",
       element ->> '$.CurrentType.Title' AS "CurrentType_Title",
       as_double(element ->> '$.PowerKW') AS "PowerKW",
       as_double(element ->> '$.CableLengthM') AS "CableLengthM",
       (SELECT count(*) FROM json_tree(element)
        WHERE type NOT IN ('OBJECT', 'NULL') AND fullkey NOT LIKE '%[%')::INT AS n_filled
FROM (
    SELECT source_file, pos, j ->> '$.ID' AS site_id,
           (generate_subscripts(items, 1) - 1)::INT AS child_pos, unnest(items) AS element
    FROM waiting_docs)
WHERE json_type(element) = 'OBJECT'
