SELECT source_key, page_no, pos, attempt, poi_uuid
FROM answer_elements SEMI JOIN pending_pages USING (source_key, page_no)
WHERE attempt BETWEEN 1 AND 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY source_key, page_no)
