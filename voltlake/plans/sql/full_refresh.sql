WITH batch AS (
    SELECT *, json_set(j, '$.country_code', to_json(tag)) AS tagged
    FROM read_texts
    WHERE tag IS NOT NULL AND is_storable
    QUALIFY row_number() OVER (PARTITION BY poi_uuid ORDER BY tag, page_no, pos) = 1
), all_connections AS (
    SELECT poi_uuid, connection_id FROM stored_connections
    UNION ALL (
        SELECT poi_uuid, connection_id FROM read_elements
        WHERE tag IS NOT NULL AND is_storable AND connection_id IS NOT NULL
        EXCEPT
        SELECT poi_uuid, connection_id FROM stored_connections)
), merged AS (
    SELECT poi_uuid,
           CASE WHEN o.poi_uuid IS NULL THEN 'inserted'
                WHEN b.poi_uuid IS NULL THEN 'retained'
                WHEN o.content = canonical(b.tagged) THEN 'skipped'
                ELSE 'updated' END AS action,
           if(action IN ('inserted', 'updated'),
              struct_pack(b.country_code, b.title, b.latitude, b.longitude),
              struct_pack(o.country_code, o.title, o.latitude, o.longitude)) AS site
    FROM old_sites o FULL JOIN batch b USING (poi_uuid)
)
SELECT poi_uuid, site.*, (SELECT count(*) FROM all_connections c WHERE c.poi_uuid = m.poi_uuid) AS n_connections, action
FROM merged m
