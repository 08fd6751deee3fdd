-- Documents from all the places they come from, read by the same rules.
WITH
answers AS (
    SELECT *, CASE WHEN status = 'ok' THEN json_array_length(body) ELSE 0 END::BIGINT AS n_docs
    FROM (
        SELECT *,
               CASE WHEN error IS NOT NULL OR http_status IS NULL THEN 'network_error'
                    WHEN http_status <> 200 THEN 'http_error'
                    WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
                    WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                    WHEN json_array_length(body) = 0 THEN 'empty'
                    ELSE 'ok' END AS status
        FROM responses)
),
answer_elements AS (
    SELECT *, CASE WHEN NOT is_blank(element -> '$.UUID') THEN element ->> '$.UUID' END AS poi_uuid
    FROM (
        SELECT source_key, page_no, attempt, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS element
        FROM (SELECT *, json_extract(CASE WHEN status = 'ok' THEN body END, '$[*]') AS items FROM answers))
),
zone_files AS (
    SELECT *, CASE WHEN status = 'ok' THEN json_array_length(text) ELSE 0 END::BIGINT AS n_docs
    FROM (
        SELECT *,
               try(decode(content)) AS text,
               CASE WHEN regexp_full_match(file_name, 'pois_[A-Z]{2}\.json') THEN file_name[6:7] END AS tag,
               CASE WHEN content IS NULL THEN 'missing'
                    WHEN text IS NULL THEN 'unreadable'
                    WHEN NOT json_valid(text) THEN 'invalid_json'
                    WHEN json_type(text) <> 'ARRAY' THEN 'not_array'
                    WHEN json_array_length(text) = 0 THEN 'empty'
                    ELSE 'ok' END AS status
        FROM landing_files)
),
file_elements AS (
    SELECT *, CASE WHEN NOT is_blank(element -> '$.UUID') THEN element ->> '$.UUID' END AS poi_uuid
    FROM (
        SELECT file_name, page_no, modified_at, tag,
               (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS element
        FROM (SELECT *, json_extract(CASE WHEN status = 'ok' THEN text END, '$[*]') AS items FROM zone_files))
),
pending_pages AS (
    SELECT full_upper(country_code) AS source_key, page_no, count(*) AS n_requests
    FROM fetch_requests r
    WHERE full_upper(country_code) IN (SELECT iso_code FROM countries)
      AND NOT EXISTS (
          SELECT 1 FROM zone_files f
          WHERE f.tag = full_upper(r.country_code) AND f.page_no = r.page_no AND f.content IS NOT NULL)
    GROUP BY ALL
),
texts AS (
    SELECT 'waiting' AS feed, * FROM site_docs
    UNION ALL BY NAME
    SELECT 'stored' AS feed, poi_uuid AS stored_uuid, raw_json AS doc FROM stored_pois
    UNION ALL BY NAME
    SELECT 'file' AS feed, file_name, page_no, modified_at, tag, pos, element::VARCHAR AS doc FROM file_elements
    UNION ALL BY NAME
    SELECT 'fetched' AS feed, page_no, source_key AS tag, pos, element::VARCHAR AS doc
    FROM answer_elements SEMI JOIN pending_pages USING (source_key, page_no)
    WHERE attempt = 1
),
read_texts AS (
    SELECT *,
           CASE WHEN NOT is_blank(j -> '$.UUID') THEN j ->> '$.UUID' END AS poi_uuid,
           j ->> '$.AddressInfo.Country.ISOCode' AS country_code,
           j ->> '$.AddressInfo.Title' AS title,
           as_double(j ->> '$.AddressInfo.Latitude') AS latitude,
           as_double(j ->> '$.AddressInfo.Longitude') AS longitude,
           poi_uuid IS NOT NULL AND coalesce(length(country_code), 0) <= 2 AS is_storable,
           json_extract(j, '$.Connections[*]') AS items
    FROM (SELECT *, try_cast(doc AS JSON) AS j FROM texts)
),
read_elements AS (
    SELECT *,
           CASE WHEN NOT is_blank(element -> '$.ID') THEN as_bigint(element ->> '$.ID') END AS connection_id,
           element ->> '$.ConnectionType.Title' AS connection_type,
           as_double(element ->> '$.PowerKW') AS power_kw,
           as_int(element ->> '$.Voltage') AS voltage,
           as_int(element ->> '$.Amps') AS amperage
    FROM (
        SELECT * EXCLUDE (doc, j, items), (generate_subscripts(items, 1) - 1)::INT AS child_pos, unnest(items) AS element
        FROM read_texts
        WHERE poi_uuid IS NOT NULL)
),
waiting_docs AS (
    SELECT * FROM read_texts WHERE feed = 'waiting'
),
waiting_connections AS (
    SELECT * FROM read_elements WHERE feed = 'waiting' AND connection_id IS NOT NULL
),
-- The copies that win in each run, and over all runs.
run_sites AS (
    SELECT *, canonical(j) AS content
    FROM waiting_docs
    WHERE is_storable
    QUALIFY row_number() OVER (PARTITION BY poi_uuid, run_no ORDER BY source_file, pos) = 1
),
run_connections AS (
    SELECT *, canonical(element) AS content
    FROM waiting_connections
    WHERE is_storable
    QUALIFY row_number() OVER (PARTITION BY poi_uuid, connection_id, run_no ORDER BY source_file, pos, child_pos) = 1
),
newest_sites AS (
    SELECT * FROM run_sites QUALIFY run_no = max(run_no) OVER (PARTITION BY poi_uuid)
),
newest_connections AS (
    SELECT * FROM run_connections QUALIFY run_no = max(run_no) OVER (PARTITION BY poi_uuid, connection_id)
),
-- Stored rows with the content that a load may take as unchanged.
old_sites AS (
    SELECT *, CASE WHEN payload_hash IS NOT NULL AND json_valid(raw_json) THEN canonical(raw_json) END AS content
    FROM stored_pois
),
old_connections AS (
    SELECT *, CASE WHEN payload_hash IS NOT NULL AND json_valid(raw_json) THEN canonical(raw_json) END AS content
    FROM stored_connections
),
panels AS (
    SELECT poi_uuid, title, country_code AS country, latitude, longitude,
           (SELECT count(*) FROM stored_connections c WHERE c.poi_uuid = p.poi_uuid) AS n_connections
    FROM stored_pois p
),
staged_merge AS (
    SELECT poi_uuid, s AS staged, p AS stored,
           CASE WHEN p.poi_uuid IS NULL THEN 'inserted'
                WHEN s.poi_uuid IS NULL THEN 'retained'
                WHEN s.payload_hash IS DISTINCT FROM p.payload_hash THEN 'updated'
                ELSE 'skipped' END AS action
    FROM stored_pois p
    FULL JOIN (
        SELECT * FROM staged_pois
        WHERE poi_uuid <> '' AND coalesce(length(country_code), 0) <= 2
        QUALIFY row_number() OVER (PARTITION BY poi_uuid ORDER BY row_no) = 1
    ) s USING (poi_uuid)
)
