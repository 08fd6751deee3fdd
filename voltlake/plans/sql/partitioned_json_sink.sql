SELECT source_key, page_no, attempt, pos, canonical(element) AS doc
FROM answer_elements
WHERE json_type(element) = 'OBJECT'
