SELECT run_no, poi_uuid, count(*) AS n_copies, count(DISTINCT canonical(untagged)) AS n_variants,
       count(DISTINCT source_key) AS n_sources,
       min(source_file) AS kept_file, first(pos ORDER BY source_file, pos) AS kept_pos
FROM (
    SELECT DISTINCT run_no, poi_uuid, source_key, source_file, pos, json_remove(j, '$.country_code') AS untagged
    FROM waiting_docs
    WHERE poi_uuid IS NOT NULL)
GROUP BY run_no, poi_uuid
HAVING n_variants > 1
