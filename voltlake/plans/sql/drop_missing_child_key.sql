SELECT source_file, pos, child_pos, poi_uuid, connection_id FROM waiting_connections
