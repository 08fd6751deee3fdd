SELECT * REPLACE (to_json(current_type)::VARCHAR AS current_type, to_json(tags)::VARCHAR AS tags)
FROM staged_connections
