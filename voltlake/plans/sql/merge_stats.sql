SELECT 'pois' AS table_name,
       count(*) AS attempted,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action <> 'skipped') AS affected,
       count(*) FILTER (action = 'skipped') AS skipped
FROM staged_merge
WHERE action <> 'retained'
