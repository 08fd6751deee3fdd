SELECT poi_uuid, source_key, source_file, pos, doc, run_no, fetched_at, landed_at
FROM waiting_docs
WHERE poi_uuid IS NOT NULL
