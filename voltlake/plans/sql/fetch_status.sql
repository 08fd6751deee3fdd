SELECT response_id, source_key, page_no, attempt, status, n_docs FROM answers
