SELECT source_file, pos, poi_uuid, country_code, title, latitude, longitude, doc AS raw_json
FROM waiting_docs
WHERE poi_uuid IS NOT NULL
