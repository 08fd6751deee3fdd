SELECT request_id, country_code, coalesce(full_upper(country_code), '') AS source_key,
       CASE WHEN length(source_key) <> 2 THEN 'bad_length'
            WHEN full_upper(country_code) NOT IN (SELECT iso_code FROM countries) THEN 'unknown'
            ELSE 'ok' END AS status
FROM fetch_requests
