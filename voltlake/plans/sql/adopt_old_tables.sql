SELECT id,
       CASE WHEN connection_id IS NULL THEN 'dropped_no_key'
            WHEN poi_uuid NOT IN (SELECT poi_uuid FROM stored_pois) THEN 'dropped_no_site'
            WHEN id > min(id) OVER (PARTITION BY poi_uuid, connection_id) THEN 'dropped_repeat'
            WHEN isnan(power_kw) OR encoded_twice THEN 'repaired'
            ELSE 'clean' END AS outcome,
       if(isnan(power_kw), NULL, power_kw) AS power_kw,
       if(encoded_twice, kept ->> '$', raw_json) AS raw_json
FROM (
    SELECT *, try_cast(raw_json AS JSON) AS kept,
           json_type(kept) = 'VARCHAR' AND json_type(try_cast(kept ->> '$' AS JSON)) = 'OBJECT' AS encoded_twice
    FROM stored_connections)
