SELECT poi_uuid, staged.country_code, staged.title, staged.latitude, staged.longitude, stored.raw_json,
       if(action = 'inserted', TIMESTAMP '2025-05-01', stored.created_at) AS created_at,
       if(action = 'inserted', TIMESTAMP '2025-05-01', stored.updated_at) AS updated_at,
       staged.payload_hash, action
FROM staged_merge
WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT stored.*, action FROM staged_merge WHERE action IN ('skipped', 'retained')
