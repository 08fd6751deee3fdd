WITH batch AS (
    SELECT * FROM (
        SELECT row_no, poi_uuid, as_bigint(connection_id) AS connection_id, connection_type,
               as_double(power_kw) AS power_kw, as_int(voltage) AS voltage, as_int(amperage) AS amperage
        FROM staged_connections)
    WHERE connection_id IS NOT NULL AND poi_uuid IN (SELECT poi_uuid FROM stored_pois)
    QUALIFY row_number() OVER (PARTITION BY poi_uuid, connection_id ORDER BY row_no) = 1
)
SELECT s.id AS stored_id, b.* EXCLUDE (row_no), if(s.id IS NULL, 'inserted', 'updated') AS action
FROM batch b LEFT JOIN stored_connections s USING (poi_uuid, connection_id)
UNION ALL
SELECT id, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage, 'retained'
FROM stored_connections ANTI JOIN batch USING (poi_uuid, connection_id)
