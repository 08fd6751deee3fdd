SELECT country_code AS asked, * FROM stored_pois WHERE country_code IN ('DE', 'de') OR country_code IS NULL
