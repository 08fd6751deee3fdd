WITH written AS (
    SELECT poi_uuid, n.title, n.country_code AS country, n.latitude, n.longitude
    FROM newest_sites n LEFT JOIN old_sites o USING (poi_uuid)
    WHERE n.content IS DISTINCT FROM o.content
),
sites AS (
    FROM written
    UNION ALL
    SELECT poi_uuid, title, country_code, latitude, longitude FROM stored_pois ANTI JOIN written USING (poi_uuid)
),
children AS (
    SELECT poi_uuid FROM stored_connections
    UNION ALL
    SELECT poi_uuid FROM newest_connections ANTI JOIN stored_connections USING (poi_uuid, connection_id)
),
choices AS (
    SELECT DISTINCT visit_id,
           (SELECT min(s.poi_uuid) FROM sites s WHERE s.title = v.picked_title) AS with_title,
           (SELECT min(s.poi_uuid) FROM sites s WHERE s.country = nullif(string_split(v.locale, '_')[-1], ''))
               AS in_country,
           (SELECT min(s.poi_uuid) FROM sites s) AS overall
    FROM page_visits v
)
SELECT visit_id,
       CASE WHEN with_title IS NOT NULL THEN 'title' WHEN in_country IS NOT NULL THEN 'country' ELSE 'first' END
           AS chosen_by,
       sites.*, (SELECT count(*) FROM children c WHERE c.poi_uuid = sites.poi_uuid) AS n_connections
FROM choices JOIN sites ON poi_uuid = coalesce(with_title, in_country, overall)
