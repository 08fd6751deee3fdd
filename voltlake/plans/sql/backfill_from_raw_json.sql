SELECT poi_uuid,
       as_bigint(j ->> '$.ID') AS site_id,
       j ->> '$.OperatorInfo.Title' AS operator,
       j ->> '$.AddressInfo.Town' AS town,
       CASE (j -> '$.StatusType.IsOperational')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_operational,
       as_int(j ->> '$.NumberOfPoints') AS number_of_points,
       CASE WHEN length(j ->> '$.DateLastStatusUpdate') = 20
            THEN try_strptime(j ->> '$.DateLastStatusUpdate', '%Y-%m-%dT%H:%M:%SZ') END AS status_at
FROM (
    SELECT poi_uuid, try_cast(raw_json AS JSON) AS kept,
           if(json_type(kept) = 'VARCHAR', try_cast(kept ->> '$' AS JSON), kept) AS j
    FROM stored_pois)
