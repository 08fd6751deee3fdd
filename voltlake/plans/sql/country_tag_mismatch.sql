SELECT source_key, country_code,
       CASE WHEN country_code IS NULL THEN 'missing'
            WHEN full_upper(country_code) = source_key THEN 'wrong_case'
            WHEN country_code IN (SELECT iso_code FROM countries) THEN 'other_country'
            ELSE 'invalid' END AS kind,
       count(DISTINCT (source_file, pos)) AS n_docs, count(DISTINCT poi_uuid) AS n_sites
FROM waiting_docs
WHERE poi_uuid IS NOT NULL AND country_code IS DISTINCT FROM source_key
GROUP BY source_key, country_code
