SELECT poi_uuid, id AS connection_id, row_no, connection_type, power_kw, voltage, amperage,
       count(*) OVER (PARTITION BY poi_uuid, id) AS n_copies
FROM (SELECT *, as_bigint(connection_id) AS id FROM staged_connections)
WHERE poi_uuid IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poi_uuid, id ORDER BY row_no) = 1
