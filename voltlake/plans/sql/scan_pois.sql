SELECT * FROM stored_pois
