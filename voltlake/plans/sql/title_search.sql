SELECT search_text, count(poi_uuid) AS n_sites,
       first(title ORDER BY title, poi_uuid) AS title, first(poi_uuid ORDER BY title, poi_uuid) AS poi_uuid
FROM (
    SELECT DISTINCT search_text,
           translate(search_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS needle
    FROM page_visits WHERE search_text <> '')
LEFT JOIN (
    SELECT poi_uuid, title, translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS haystack
    FROM stored_pois
) ON contains(haystack, needle)
GROUP BY search_text
