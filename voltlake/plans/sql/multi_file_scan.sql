SELECT file_name, page_no, pos, poi_uuid FROM file_elements WHERE tag IS NOT NULL
