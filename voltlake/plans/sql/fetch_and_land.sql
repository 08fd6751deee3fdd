SELECT r.source_key, r.page_no,
       CASE WHEN length(r.source_key) <> 2 THEN 'bad_length'
            WHEN r.source_key NOT IN (SELECT iso_code FROM countries) THEN 'unknown'
            WHEN p.source_key IS NULL THEN 'already_landed'
            ELSE coalesce(a.status, 'network_error') END AS status,
       coalesce(a.n_docs, 0) AS n_docs
FROM (SELECT DISTINCT coalesce(full_upper(country_code), '') AS source_key, page_no FROM fetch_requests) r
LEFT JOIN pending_pages p ON p.source_key = r.source_key AND p.page_no = r.page_no
LEFT JOIN answers a ON a.source_key = p.source_key AND a.page_no = p.page_no AND a.attempt = 1
