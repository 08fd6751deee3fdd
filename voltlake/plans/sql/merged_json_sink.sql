SELECT tag, count(DISTINCT page_no) AS n_files, count(*) AS n_docs
FROM file_elements
WHERE tag IS NOT NULL AND json_type(element) = 'OBJECT'
GROUP BY tag
