SELECT file_name, page_no, tag, status, n_docs, octet_length(content) AS n_bytes FROM zone_files
