WITH pairs AS (
    SELECT poi_uuid, try_cast(raw_json AS JSON) AS old, j AS new
    FROM stored_pois JOIN newest_sites USING (poi_uuid)
    WHERE json_type(try_cast(raw_json AS JSON)) = 'OBJECT'
), old_leaves AS (
    SELECT poi_uuid, fullkey, canonical(t.value) AS old_value
    FROM pairs, json_tree(old) t WHERE type <> 'OBJECT' AND fullkey NOT LIKE '%[%'
), new_leaves AS (
    SELECT poi_uuid, fullkey, canonical(t.value) AS new_value
    FROM pairs, json_tree(new) t WHERE type <> 'OBJECT' AND fullkey NOT LIKE '%[%'
)
SELECT poi_uuid, replace(fullkey[3:], '"', '') AS path,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM old_leaves FULL JOIN new_leaves USING (poi_uuid, fullkey)
WHERE old_value IS DISTINCT FROM new_value
