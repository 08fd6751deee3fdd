SELECT source_file, pos,
       as_bigint(j ->> '$.ID') AS "ID",
       CASE WHEN json_type(j, '$.UUID') <> 'OBJECT' THEN j ->> '$.UUID' END AS "UUID",
       title AS "AddressInfo_Title",
       latitude AS "AddressInfo_Latitude",
       country_code AS "AddressInfo_Country_ISOCode",
       j ->> '$.OperatorInfo.Title' AS "OperatorInfo_Title",
       j ->> '$.Access.Hours.Note' AS "Access_Hours_Note",
       (SELECT count(*) FROM json_tree(j) WHERE type NOT IN ('OBJECT', 'NULL') AND fullkey NOT LIKE '%[%')::INT AS n_filled
FROM waiting_docs
WHERE json_type(j) = 'OBJECT'
