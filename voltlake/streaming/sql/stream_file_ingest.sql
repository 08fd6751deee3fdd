SELECT poi_uuid, connection_id, connection_type, power_kw, voltage, amperage, file_name, page_no
FROM read_elements
WHERE feed = 'file' AND tag IS NOT NULL AND is_storable AND connection_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY poi_uuid, connection_id ORDER BY modified_at DESC, file_name, page_no, pos, child_pos) = 1
