WITH choices AS (
    SELECT DISTINCT visit_id,
           (SELECT min(p.poi_uuid) FROM stored_pois p WHERE p.title = v.picked_title) AS with_title,
           (SELECT min(p.poi_uuid) FROM stored_pois p
            WHERE p.country_code = nullif(string_split(v.locale, '_')[-1], '')) AS in_country,
           (SELECT min(p.poi_uuid) FROM stored_pois p) AS overall
    FROM page_visits v
)
SELECT visit_id,
       CASE WHEN with_title IS NOT NULL THEN 'title' WHEN in_country IS NOT NULL THEN 'country' ELSE 'first' END
           AS chosen_by,
       panels.*
FROM choices JOIN panels ON poi_uuid = coalesce(with_title, in_country, overall)
