SELECT * FROM stored_connections
