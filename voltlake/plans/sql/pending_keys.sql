SELECT source_key, page_no, n_requests FROM pending_pages
