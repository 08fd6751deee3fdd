SELECT visit_id, if(in_country IS NULL, 'first', 'country') AS chosen_by, coalesce(in_country, overall) AS poi_uuid
FROM (
    SELECT DISTINCT visit_id,
           (SELECT min(p.poi_uuid) FROM stored_pois p
            WHERE p.country_code = nullif(string_split(v.locale, '_')[-1], '')) AS in_country,
           (SELECT min(p.poi_uuid) FROM stored_pois p) AS overall
    FROM page_visits v)
WHERE overall IS NOT NULL
